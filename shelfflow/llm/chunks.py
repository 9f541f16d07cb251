"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where chunks end, so an edit changes only
the chunks around it.  Boundaries are normalised: hard to reach before the wanted
size and easy after it.  A fingerprint is the set of chunk digests with their
lengths; likeness is the share of the smaller text's bytes in common chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfflow.llm.storage import in_pieces, utf8

LEAST, WANTED, MOST = 16, 64, 256
# Number of hash bits that must be zero before and after the wanted size.
HARD_BITS, EASY_BITS = 6, 4
# One pseudo-random 32-bit number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after each byte: h = 2h + gear[byte], in 32 bits, by doubling windows."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        before = hashes[:-width] << np.uint32(width)
        hashes = hashes.copy()
        hashes[width:] += before
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    hashes = gear_hashes(data)
    easy = np.flatnonzero(hashes >> np.uint32(32 - EASY_BITS) == 0) + 1
    hard = easy[hashes[easy - 1] >> np.uint32(32 - HARD_BITS) == 0].tolist() + [len(data)]
    easy = easy.tolist() + [len(data)]
    ends, start, h, e = [], 0, 0, 0
    while start < len(data):
        while hard[h] < start + LEAST and hard[h] < len(data):
            h += 1
        end = hard[h]
        if end > start + WANTED:
            while easy[e] < start + WANTED and easy[e] < len(data):
                e += 1
            end = min(easy[e], start + MOST)
        ends.append(end)
        start = end
    return ends


def fingerprint(text: bytes | None) -> str:
    """The text's different chunks as ``digest:length``, sorted and joined by spaces."""
    data = text or b""
    if not data:
        return ""
    ends = chunk_ends(data)
    digest = xxhash.xxh32_hexdigest
    return " ".join(sorted({f"{digest(data[a:b])}:{b - a}" for a, b in zip([0, *ends], ends)}))


def likeness(one: str, other: str) -> float:
    """Share of the smaller fingerprint's bytes in chunks that both have; 1 for two empty texts."""
    a, b = set(one.split()), set(other.split())
    size = lambda chunks: sum(int(c.rpartition(":")[2]) for c in chunks)
    if not a or not b:
        return float(a == b)
    return size(a & b) / min(size(a), size(b))


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps text columns to the new names.

    Other columns stay.  A null text counts as empty, whose fingerprint is the
    empty string.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring rows may hold the same text in different columns.
        remembered = lru_cache(2 * len(texts))(fingerprint)
        for batch in in_pieces(batches):
            kept = {c: batch.column(c) for c in batch.schema.names if c not in texts}
            made = [map(remembered, row) for row in zip(*(utf8(batch.column(c)) for c in texts))]
            prints = zip(*made) if made else [[] for _ in texts]
            yield pa.record_batch(kept | {name: pa.array(x, pa.string()) for name, x in zip(texts.values(), prints)})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in texts]
    return rows.mapInArrow(add, ", ".join([*kept, *(f"`{name}` string" for name in texts.values())]))


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each named pair of fingerprint columns: how alike they are, from 0 to 1.

    A null fingerprint is like nothing.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {
                name: pa.array(
                    [
                        0.0 if a is None or b is None else likeness(a, b)
                        for a, b in zip(batch.column(one).to_pylist(), batch.column(other).to_pylist())
                    ],
                    pa.float64(),
                )
                for name, (one, other) in pairs.items()
            }
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names} | made)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [f"`{name}` double" for name in pairs]
    return rows.mapInArrow(add, ", ".join(kinds))
