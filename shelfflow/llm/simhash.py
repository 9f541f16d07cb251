"""SimHash near-dedup with a generalised pigeonhole search over fingerprints.

A document's 64-bit fingerprint takes each bit from the majority of its shingle
hashes.  To find fingerprints that differ in few bits, correlated bits are grouped
into partitions and every partition gets its own distance threshold, chosen by
dynamic programming on estimated candidate counts.  If the thresholds add up to
``max_bits - partitions + 1``, two close fingerprints must agree within the
threshold in at least one partition; candidates found there are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.components import block_roots, connected_components
from shelfflow.llm.storage import in_pieces, saved, utf8

# A bucket of more fingerprints than this is searched by flipped bits instead,
# whose groups stay small however full the bucket is.
LARGEST_BUCKET = 1024
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 100


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the hashes of all word shingles, repeats included.

    Words are split at ASCII white space and compared without ASCII case.  A
    text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), map(b" ".join, runs)), dtype="<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a signed long) of every text."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            prints = np.array([fingerprint(x, shingle_words) for x in utf8(batch.column("text"))], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, fingerprint long")


def fingerprint_column(text: str, shingle_words: int = 3):
    """The same fingerprint as a column beside others."""

    def signed(value):
        found = fingerprint(None if value is None else bytes(value), shingle_words)
        return found - (found >> 63 << 64)

    return F.udf(signed, "long")(F.col(text).cast("binary"))


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """64 x 64 absolute correlation of the bits over all fingerprints.

    Tasks add up their own products, so 4,096 sums reach the caller.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            column = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            bits = np.unpackbits(column.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            rows = np.hstack([bits, np.ones((len(bits), 1))])
            total += rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array(total.ravel())})

    sums = prints.select("fingerprint").mapInArrow(products, "i int, j int, total double")
    both = np.zeros((65, 65))
    for row in sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        both[row["i"], row["j"]] = row["total"]
    n = max(both[64, 64], 1.0)
    mean = both[64, :64] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs(both[:64, :64] / n - np.outer(mean, mean)) / np.outer(spread, spread)


def correlated_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of like size, correlated bits together."""
    free, groups = set(range(len(correlation))), []
    for left in range(parts, 0, -1):
        group = [max(sorted(free), key=lambda b: correlation[b, sorted(free)].sum())]
        free.remove(group[0])
        for _ in range(round((len(free) + 1) / left) - 1):
            group.append(max(sorted(free), key=lambda b: correlation[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds from -1 (leave the partition out) that keep every close pair.

    ``costs[i][t + 1]`` is partition i's cost at threshold t; the thresholds add
    up to ``max_bits - len(costs) + 1``.  Returns the cost and the thresholds.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1):
                option = (cost + part[t + 1], [*chosen, t])
                grown[spent + t] = min(grown.get(spent + t, option), option)
        best = grown
    return best[max_bits - len(costs) + 1]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _near(value, bits: list[int], threshold: int):
    """Array of all values that differ from ``value`` in at most ``threshold`` of ``bits``."""
    flips = [_mask(c) for k in range(threshold + 1) for c in combinations(bits, k)]
    return F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), lambda flip: value.bitwiseXOR(flip))


def _probes(prints: DataFrame, groups: list[list[int]], thresholds: list[int]) -> DataFrame:
    """``part``, ``value``, ``fingerprint``: every bucket that a fingerprint looks into."""

    def buckets(part: int, bits: list[int], threshold: int):
        values = _near(F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)).cast("long")), bits, threshold)
        return F.transform(values, lambda value: F.struct(F.lit(part).alias("part"), value.alias("value")))

    keys = [buckets(i, bits, t) for i, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    return prints.select("fingerprint", F.explode(F.concat(*keys)).alias("key")).select("key.*", "fingerprint")


def search_plan(prints: DataFrame, max_bits: int) -> tuple[list[list[int]], list[int]]:
    """Bit groups and thresholds with the least estimated cost over all fingerprints.

    Pairs that share a whole partition are counted exactly; at a higher threshold
    their number is raised by how often single bits of the partition differ.
    """
    correlation = bit_correlation(prints)
    n = prints.count()
    plans = []
    for parts in range(2, max_bits + 2) if max_bits else [1]:
        groups = correlated_groups(correlation, parts)
        buckets = _probes(prints, groups, [0] * parts).groupBy("part", "value").count()
        pairs = {r["part"]: r["pairs"] for r in buckets.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs")).collect()}
        costs = [
            [0.0] + [comb(len(bits), t) * pairs.get(i, 0.0) + PROBE_COST * n * sum(comb(len(bits), k) for k in range(t + 1)) for t in range(max_bits + 1)]
            for i, bits in enumerate(groups)
        ]
        plans.append((*allocate_thresholds(costs, max_bits), groups))
    _, thresholds, groups = min(plans)
    return groups, thresholds


def _verified(max_bits: int):
    """Edges from each fingerprint of a bucket to the smallest one that close pairs reach."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [], []
            for found in batch.column("prints").to_pylist():
                prints = np.unique(np.array(found, np.int64))
                linked = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= max_bits
                if np.count_nonzero(linked) > len(prints):
                    root, _ = block_roots(linked, prints, prints)
                    nodes.append(prints[root != prints])
                    roots.append(root[root != prints])
            joined = lambda x: pa.array(np.concatenate([np.empty(0, np.int64), *x]))
            yield pa.record_batch({"node": joined(nodes), "root": joined(roots)})

    return verify


def _flipped_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges between close fingerprints that share a value after flipping few bits of each.

    Half of the differing bits are flipped on either side, so a group holds only
    the neighbours of one 64-bit value.
    """
    outer, inner = max_bits - max_bits // 2, max_bits // 2
    value = F.explode(_near(F.col("fingerprint"), list(range(64)), outer))
    flipped = prints.select("fingerprint", value.alias("value"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= inner
    centres = flipped.groupBy("value").agg(F.min(F.when(close, F.col("fingerprint"))).alias("root"), F.count("*").alias("n"))
    centres = centres.where((F.col("n") > 1) & F.col("root").isNotNull())
    return flipped.join(centres, "value").where(F.col("fingerprint") != F.col("root")).select(
        F.col("fingerprint").alias("node"), "root"
    )


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``node``, ``root``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values of ``fingerprint``.
    """
    groups, thresholds = search_plan(prints, max_bits)
    probes = _probes(prints, groups, thresholds)
    full = saved(
        probes.groupBy("part", "value").count().where(F.col("count") > LARGEST_BUCKET).select("part", "value"), "full-buckets"
    )
    buckets = (
        probes.join(full, ["part", "value"], "left_anti")
        .groupBy("part", "value")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
    )
    links = buckets.select("prints").mapInArrow(_verified(max_bits), "node long, root long")
    crowded = probes.join(full, ["part", "value"], "left_semi").select("fingerprint").distinct()
    return links.unionByName(_flipped_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` of ``near_groups``."""
    return near_groups(docs, shingle_words, max_bits).drop("root")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``root``: groups of documents with close fingerprints.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links reach,
    and ``root`` a fingerprint that tells groups apart even where rows share an id.
    Equal fingerprints are reduced to one before the search, so copies cost
    nothing there.  Texts without words have fingerprint 0 and link like any other;
    null texts count as empty.
    """
    printed = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    firsts = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return printed.join(saved(components, "fingerprint-components"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "root"
    )
