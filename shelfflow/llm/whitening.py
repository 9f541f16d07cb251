"""Whiten embeddings with their principal components, found by Lanczos bidiagonalisation.

Each step multiplies the centred vectors X with a direction v, and the result with X
again.  Both products are sums over rows, so one pass gives them, and what comes
back has as many numbers as a vector has entries.  The left vectors, one number per row,
are never stored: u = Xc, and the short c is kept instead, which is all that it takes to
keep them at right angles to each other.  The singular value decomposition of the
small bidiagonal matrix then yields the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.storage import saved

# Entries are held in steps of 1/256, so that their sums are exact.
STEPS = 256
# Products smaller than this share of the largest one count as zero.
TINY = 1e-10
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(points: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """What ``part`` makes of blocks of the points, summed up over all of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(part, _blocks(batches, dims)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(total)})

    sums = points.select("x").mapInArrow(parts, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])


@dataclass
class Components:
    """Principal components of the different vectors of one length."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # entries x components, unit length
    variances: np.ndarray
    total: float  # variance in all directions
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def _product(mean: np.ndarray, direction: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """For centred rows X and p = X direction: the squares of p and of X, and the product of X with p."""

    def part(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        p = centred @ direction
        return np.concatenate([[p @ p, np.vdot(centred, centred)], p @ centred])

    return part


def principal_components(points: DataFrame, dims: int, n: int, wanted: int, seed: int = 42) -> Components:
    """Up to ``wanted`` components of ``n`` points, largest variance first.

    Directions in which all points agree have no variance and are left out.
    """
    sums = _summed(points, dims, lambda x: x.sum(axis=0), "long")
    rng = np.random.default_rng(seed)
    right = np.zeros((dims, 0))  # directions v
    left = np.zeros((dims, 0))  # c of each u = Xc
    back = np.zeros((dims, 0))  # product of X with each u
    small = np.zeros((0, 0))
    link, total, scale, broken = 0.0, 0.0, 0.0, False

    def aside(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right @ (right.T @ vector)
        return vector

    direction = rng.standard_normal(dims)
    direction /= np.linalg.norm(direction)
    for step in range(dims):
        right = np.column_stack([right, direction])
        c = direction - link * left[:, -1] if step else direction
        square, total, *product = _summed(points, dims, _product(sums / n, c))
        product = np.array(product)
        overlap = left.T @ product
        c, product = c - left @ overlap, product - back @ overlap
        length = np.sqrt(max(0.0, square - overlap @ overlap))
        scale = max(scale, length)
        if length <= TINY * scale:
            length, c, product = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            c, product = c / length, product / length
        left, back = np.column_stack([left, c]), np.column_stack([back, product])
        small = np.pad(small, ((0, 1), (0, 1)))
        small[-1, -1] = length
        if step:
            small[-2, -1] = link
        rest = aside(product - length * direction)
        link = float(np.linalg.norm(rest))
        inner, deviations, outer = np.linalg.svd(small)
        if step + 1 == dims or total == 0:
            break
        if link <= TINY * scale:
            # These directions are closed; equal variances may hide others, so all are searched.
            link, broken, rest = 0.0, True, aside(rng.standard_normal(dims))
        elif not broken and step + 1 >= wanted and link * np.abs(inner[-1, :wanted]).max() <= 1e-15 * scale:
            break
        direction = rest / np.linalg.norm(rest)
    keep = [k for k in range(min(wanted, len(deviations))) if deviations[k] > TINY * scale]
    return Components(n, sums, right @ outer.T[:, keep], deviations[keep] ** 2 / n, total / n)


def _identity_error(points: DataFrame, dims: int, found: Components) -> float:
    """How far the covariance of the whitened points is from the identity, at most."""

    def part(x: np.ndarray) -> np.ndarray:
        w = found.whiten(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    k = len(found.variances)
    means, squares = np.split(_summed(points, dims, part) / found.n, [k])
    return float(np.abs(squares.reshape(k, k) - np.outer(means, means) - np.eye(k)).max())


def _whitened(vectors: DataFrame, dims: int, found: Components) -> DataFrame:
    k = len(found.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = next(_blocks(iter([batch]), dims))
            reach = float(np.abs(x * float(found.n) - found.sums).max(initial=0))
            # Exact numbers: Python's own where 64 bits might not do.
            kind = object if reach**2 * dims > 2**62 else np.int64
            apart = ((x.astype(kind) * found.n - found.sums.astype(kind)) ** 2).sum(axis=1)
            squares = pa.array(map(Decimal, apart.tolist()), pa.decimal128(38, 0))
            columns = {
                "vec_id": np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), k),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * k, found.n),
                "deviation": squares.take(pa.array(np.repeat(np.arange(len(x)), k))),
                "whitened": found.whiten(x).ravel(),
                "explained": np.tile(found.variances / found.total, len(x)),
                "identity_error": np.full(len(x) * k, found.identity_error),
            }
            yield pa.record_batch(columns)

    return vectors.select("vec_id", "x").mapInArrow(add, RESULT)


def whitened_vectors(rows: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector of ``vec_id``, ``embedding`` and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's place along the component in standard deviations,
    ``explained`` the component's share of all variance, and ``deviation`` the squared
    distance of the vector from the mean, times the squared number ``n`` of different
    vectors, exactly.  ``identity_error`` says how far the whitened
    vectors' covariance is from the identity.  Means and variances count equal
    vectors once.  Null vectors and those with null or non-finite entries have no
    rows.  Vectors of each length have components of their own; where all are equal, there are none.
    """
    bad = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    steps = F.transform("embedding", lambda e: F.floor(e.cast("double") * STEPS))
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", bad) & (F.size("embedding") > 0)
    vectors = saved(rows.where(usable).select("vec_id", steps.alias("x")), "stepped-vectors")
    points = saved(vectors.select("x").distinct(), "different-vectors")
    found = []
    for dims, n in sorted(map(tuple, points.groupBy(F.size("x")).count().collect())):
        same = points.where(F.size("x") == dims)
        model = principal_components(same, dims, n, components)
        if len(model.variances):
            model.identity_error = _identity_error(same, dims, model)
            found.append(_whitened(vectors.where(F.size("x") == dims), dims, model))
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], RESULT)
