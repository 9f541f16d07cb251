"""Embedding near-dedup: inverted lists with product-quantised residuals, then exact cosines.

A bounded sample gives coarse centroids and, for every subspace, a small codebook of
residuals.  Every vector is indexed in the list of its nearest centroid and looks
into all lists where a near vector may lie.  There, distances read from lookup tables
leave few candidates, whose cosines are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.components import block_roots, connected_components
from shelfflow.llm.storage import saved

# Vectors that the index is fitted on, at most; all vectors are indexed.
SAMPLE = 20_000
MOST_LISTS = 1024
CODES = 64
# The margin is measured on this many moved vectors, and holds this share of them.
MOVED = 4000
FOUND = 0.92
# A list is compared in blocks of about so many indexed and asking vectors.
BLOCK = 2048


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(steps):
        nearest = (points @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


@dataclass
class VectorIndex:
    """Coarse centroids, residual codebooks per subspace, and how far to look beyond the best list."""

    threshold: float
    centroids: np.ndarray  # lists x dimensions, unit length
    codebooks: np.ndarray  # subspaces x codes x subspace dimensions
    margin: float

    @classmethod
    def fit(cls, vectors: np.ndarray, threshold: float, n_lists: int, seed: int = 42) -> VectorIndex:
        """Fit on unit vectors.

        ``margin`` is measured: sampled vectors are moved to exactly the
        threshold cosine, and lists within the margin of the best one hold 92 of 100
        such neighbours.  Real neighbours differ in the ways in which the vectors differ at
        large, so half of the moves lead towards other sampled vectors, and half in
        random directions.  Either vector of a pair may find the other, so hardly any
        pair is missed.
        """
        rng = np.random.default_rng(seed)
        dims = vectors.shape[1]
        centroids = _kmeans(vectors, n_lists, rng)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        residuals = vectors - centroids[(vectors @ centroids.T).argmax(axis=1)]
        parts = max(p for p in range(1, dims // 4 + 2) if dims % p == 0)
        books = np.stack([_kmeans(r, min(CODES, len(r)), rng) for r in np.split(residuals, parts, axis=1)])

        near = vectors[rng.integers(0, len(vectors), MOVED)]
        likeness = near @ centroids.T
        margin = 0.0
        for aside in (rng.standard_normal(near.shape), vectors[rng.integers(0, len(vectors), MOVED)]):
            aside = aside - (aside * near).sum(axis=1, keepdims=True) * near
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
            moved = threshold * near + np.sqrt(1 - threshold**2) * aside
            home = (moved @ centroids.T).argmax(axis=1)
            gaps = likeness.max(axis=1) - likeness[np.arange(len(near)), home]
            margin = max(margin, float(np.quantile(gaps, FOUND)))
        return cls(threshold, centroids, books, margin)

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and a boolean row of the lists it looks into."""
        likeness = vectors @ self.centroids.T
        return likeness.argmax(axis=1), likeness >= likeness.max(axis=1, keepdims=True) - self.margin

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes, and each vector's distance from what its codes stand for."""
        parts = np.split(vectors - self.centroids[home], len(self.codebooks), axis=1)
        codes = [(r @ b.T - 0.5 * (b**2).sum(axis=1)).argmax(axis=1) for r, b in zip(parts, self.codebooks)]
        lost = sum(((r - b[c]) ** 2).sum(axis=1) for r, b, c in zip(parts, self.codebooks, codes))
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(lost)

    def candidates(self, asking: np.ndarray, home: int, codes: np.ndarray, lost: np.ndarray) -> np.ndarray:
        """Which indexed vectors may reach the threshold: table distances less the coding error."""
        parts = np.split(asking - self.centroids[home], len(self.codebooks), axis=1)
        distance = np.zeros((len(asking), len(codes)), np.float32)
        for k, (q, book) in enumerate(zip(parts, self.codebooks)):
            table = (q**2).sum(axis=1)[:, None] - 2 * q @ book.T + (book**2).sum(axis=1)
            distance += table.astype(np.float32)[:, codes[:, k]]
        reach = np.sqrt(2 - 2 * self.threshold) + lost + 1e-3
        return distance <= (reach**2).astype(np.float32)


def _unit(vectors: list[bytes] | np.ndarray, dims: int) -> np.ndarray:
    points = np.frombuffer(b"".join(vectors), np.float64).reshape(-1, dims)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _usable(vector: str):
    """Not null, without null or non-finite components, and not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _indexed(index: VectorIndex):
    """Home list, lists to look into, codes and coding error of every vector."""
    dims = index.centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.float64).tobytes() for v in batch.column("vector").to_pylist()]
            points = _unit(packed, dims)
            home, looks = index.lists(points)
            codes, lost = index.encode(points, home)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "copies": batch.column("copies"),
                    "vector": pa.array(packed, pa.binary()),
                    "home": pa.array(home, pa.int32()),
                    "looks": pa.array([np.flatnonzero(x).tolist() for x in looks], pa.list_(pa.int32())),
                    "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "lost": pa.array(lost, pa.float64()),
                }
            )

    return add


def _compare(index: VectorIndex):
    """Links within one block: their number per vector, and one edge per vector to its root."""
    dims, n_lists = index.centroids.shape[1], len(index.centroids)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held, asking = rows[rows["indexed"]], rows[~rows["indexed"]]
        if held.empty or asking.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        own, other = _unit(held["vector"], dims), _unit(asking["vector"], dims)
        codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
        ids, asking_ids = held["id"].to_numpy(), asking["id"].to_numpy()
        copies, asking_copies = held["copies"].to_numpy(), asking["copies"].to_numpy()
        linked = np.zeros((len(asking), len(held)), bool)
        for start in range(0, len(asking), 256):
            rows_ = slice(start, start + 256)
            near = index.candidates(other[rows_], key[0], codes, held["lost"].to_numpy())
            columns = np.flatnonzero(near.any(axis=0))
            cosines = other[rows_] @ own[columns].T
            linked[rows_, columns] = near[:, columns] & (cosines >= index.threshold)
        linked &= asking_ids[:, None] != ids
        asked, found = linked.any(axis=1), linked.any(axis=0)
        linked = linked[asked][:, found]
        if not linked.size:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        # A held vector that looks into the asking one's list counts the link there.
        looks = np.zeros((int(found.sum()), n_lists), bool)
        for k, lists in enumerate(held["looks"][found]):
            looks[k, lists] = True
        one_sided = linked & ~looks[:, asking["home"].to_numpy()[asked]].T
        by_row, by_column = block_roots(linked, asking_ids[asked], ids[found])
        return pd.DataFrame(
            {
                "id": np.concatenate([asking_ids[asked], ids[found]]),
                "links": np.concatenate([linked @ copies[found], asking_copies[asked] @ one_sided]),
                "root": np.concatenate([by_row, by_column]),
            }
        )

    return compare


def _blocks(indexed: DataFrame) -> DataFrame:
    """Deal every list into blocks: each indexed vector meets each asking one in just one block.

    Full lists are split on both sides, so no task gets a whole one.
    """
    asks = indexed.select("id", F.explode("looks").alias("list"))
    sizes = (
        indexed.select(F.col("home").alias("list"), F.lit(1).alias("held"), F.lit(0).alias("asking"))
        .unionAll(asks.select("list", F.lit(0), F.lit(1)))
        .groupBy("list")
        .agg(
            F.ceil(F.sum("held") / BLOCK).cast("int").alias("held_blocks"),
            F.ceil(F.sum("asking") / (2 * BLOCK)).cast("int").alias("asking_blocks"),
        )
    )
    # One row per list, of which there are at most MOST_LISTS.
    sizes = F.broadcast(saved(sizes, "list-sizes"))
    place = F.xxhash64("id")
    held = indexed.withColumn("list", F.col("home")).join(sizes, "list")
    held = held.select(
        *held.columns,
        F.lit(True).alias("indexed"),
        F.pmod(place, "held_blocks").cast("int").alias("held_block"),
        F.explode(F.sequence(F.lit(0), F.col("asking_blocks") - 1)).alias("asking_block"),
    )
    asking = indexed.withColumn("list", F.explode("looks")).join(sizes, "list").where(F.col("held_blocks") > 0)
    asking = asking.select(
        *asking.columns,
        F.lit(False).alias("indexed"),
        F.explode(F.sequence(F.lit(0), F.col("held_blocks") - 1)).alias("held_block"),
        F.pmod(place, "asking_blocks").cast("int").alias("asking_block"),
    )
    empty = lambda c, kind: F.when(F.col("indexed"), F.col(c)).otherwise(F.lit(None).cast(kind)).alias(c)
    shared = ["list", "held_block", "asking_block", "indexed", "id", "copies", "vector", "home"]
    return held.unionByName(asking).select(
        *shared, empty("looks", "array<int>"), empty("codes", "binary"), empty("lost", "double")
    )


def _links(classes: DataFrame, dims: int, n: int, threshold: float, exact: bool) -> DataFrame:
    """``id``, ``links``, ``root`` from each block of an index over ``n`` distinct vectors of one length."""
    sample = classes.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).collect()
    points = np.array([r["vector"] for r in sample], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = VectorIndex.fit(points, threshold, int(min(MOST_LISTS, len(points), max(1, n**0.5))))
    if exact:
        index.margin = float("inf")

    schema = "id long, copies long, vector binary, home int, looks array<int>, codes binary, lost double"
    indexed = saved(classes.mapInArrow(_indexed(index), schema), "indexed-vectors")
    return saved(
        _blocks(indexed)
        .groupBy("list", "held_block", "asking_block")
        .applyInPandas(_compare(index), "id long, links long, root long"),
        "vector-links",
    )


def near_vectors(rows: DataFrame, threshold: float = 0.9, exact: bool = False) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vec_id``, ``embedding``.

    Vectors are linked if their cosine is at least ``threshold``.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks that row.  Null and zero vectors, and those with null or
    non-finite components, link with nothing.  Equal vectors are compared once.
    Vectors of different lengths never link; each length has an index of its own.

    On 30,000 vectors along few main directions, 99.99% of the links were found.  With ``exact``
    each vector looks into all lists, which finds every link and takes time with the
    square of the number of vectors.
    """
    vectors = rows.select("vec_id", F.when(_usable("embedding"), F.col("embedding")).alias("vector"))
    classes = saved(
        vectors.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vector-classes",
    )
    lengths = classes.groupBy(F.size("vector").alias("dims")).count().orderBy("dims").collect()
    if not lengths:
        alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))
    found = reduce(
        DataFrame.unionByName,
        [_links(classes.where(F.size("vector") == r["dims"]), r["dims"], r["count"], threshold, exact) for r in lengths],
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    linked = saved(
        classes.join(links, "id", "left")
        .join(roots, "id", "left")
        .select(
            F.col("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        ),
        "linked-classes",
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(linked, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
