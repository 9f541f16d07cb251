"""Line dedup: drop lines that many documents repeat, keeping one occurrence.

Two Bloom filters over line digests, one for digests seen once and one for
digests seen again, find the lines that may repeat.  Only those are shuffled, to
count their documents exactly and to choose the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfflow.llm.storage import in_pieces, quoted, saved, utf8

# A filter has at least 16 bits per line and at most 2^28 bits (32 MB).  Beyond
# 16 million lines it fills up: more lines are then checked exactly, none fewer.
BITS_PER_LINE = 16
LEAST_BITS = 1 << 20
MOST_BITS = 1 << 28
PROBES = 2
SLICES = 64


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None if it is short.

    ``bytes.strip`` and ``bytes.lower`` touch ASCII characters only.
    """
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _document_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            digests = []
            for text in utf8(batch.column("text")):
                found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
                digests.append(b"".join(found - {None}))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "keys": pa.array(digests, pa.binary())})

    return keys


def _bits(keys: list[bytes], n_bits: int) -> np.ndarray:
    """Filter positions of concatenated 16-byte digests: one row per digest."""
    halves = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, PROBES)
    return (halves & np.uint64(n_bits - 1)).astype(np.int64)


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows of places have all their bits set."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)


def _set(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def _fill(n_bits: int):
    """Each task's pair of filters, cut into slices."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            for keys in batch.column("keys").to_pylist():
                places = _bits([keys], n_bits)
                seen = _holds(once, places)
                _set(again, places[seen])
                _set(once, places[~seen])
        cut = lambda bits: [part.tobytes() for part in bits.reshape(SLICES, -1)]
        yield pa.record_batch(
            {"slice": pa.array(range(SLICES), pa.int32()), "once": pa.array(cut(once)), "again": pa.array(cut(again))}
        )

    return fill


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the tasks' filters slice by slice: what two tasks saw once was seen again."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, again = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["again"], np.uint8)
            if row["slice"] in merged:
                before, twice = merged[row["slice"]]
                merged[row["slice"]] = [before | once, twice | again | (before & once)]
            else:
                merged[row["slice"]] = [once, again]
    yield pa.record_batch(
        {"slice": pa.array(merged, pa.int32()), "again": pa.array([x[1].tobytes() for x in merged.values()], pa.binary())}
    )


def _suspects(again: np.ndarray, n_bits: int):
    """The (document, digest) rows whose digest the second filter holds."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").to_pylist()
            counts = [len(k) // 16 for k in keys]
            held = _holds(again, _bits(keys, n_bits))
            flat = np.frombuffer(b"".join(keys), dtype="V16")[held]
            docs = pa.array(np.repeat(np.arange(len(keys)), counts)[held])
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(docs), "key": pa.array(flat.tolist(), pa.binary())})

    return suspects


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``keys``: digests of the lines that each document must drop."""
    keyed = saved(
        docs.select("doc_id", "text").mapInArrow(_document_keys(min_chars), "doc_id long, keys binary"), "line-keys"
    ).where(F.length("keys") > 0)
    lines = keyed.agg(F.coalesce(F.sum(F.length("keys")), F.lit(0)) / 16).first()[0]
    n_bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(lines * BITS_PER_LINE).bit_length()))
    slices = (
        keyed.mapInArrow(_fill(n_bits), "slice int, once binary, again binary")
        .repartition("slice")
        .mapInArrow(_merge, "slice int, again binary")
    )
    # The collected filter is at most MOST_BITS, whatever the corpus holds.
    held = {row["slice"]: row["again"] for row in slices.collect()}
    again = np.frombuffer(b"".join(bytes(held.get(k, bytes(n_bits // SLICES // 8))) for k in range(SLICES)), np.uint8)

    suspects = keyed.mapInArrow(_suspects(again, n_bits), "doc_id long, key binary")
    # Saved, so that a line of very many documents can be split over several join tasks.
    repeated = saved(
        suspects.groupBy("key")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("key", "keeper"),
        "repeated-lines",
    )
    dropped = suspects.join(repeated, "key").where(F.col("doc_id") < F.col("keeper"))
    return dropped.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _without(min_chars: int):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts, lines, dropped = [], [], []
            for text, keys in zip(utf8(batch.column("text")), batch.column("keys").to_pylist()):
                own = (text or b"").split(b"\n")
                gone = set(keys or ())
                kept = [x for x in own if line_key(x, min_chars) not in gone] if gone else own
                texts.append(text if len(kept) == len(own) else b"\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            yield pa.record_batch(
                {
                    "rest": batch.column("rest"),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(lines, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64()),
                }
            )

    return rebuild


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``document``, ``n_lines``, ``n_dropped``: documents without widely repeated lines.

    ``document`` holds all columns of ``docs``, whatever their names.  A line
    counts by its text without outer white space and ASCII case.  Lines of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold go
    from all of them but the one with the largest id.  A null text stays null and
    counts as one empty line; a document that loses all its lines has an empty
    text.  Rows that share an id count as documents of their own.
    """
    keys = repeated_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "dropping")
    rest = F.struct(*quoted(c for c in docs.columns if c != "text"))
    rows = docs.select(rest.alias("rest"), "text").join(keys, F.col("rest.doc_id") == F.col("dropping"), "left")
    kinds = T.StructType([rows.schema["rest"], rows.schema["text"]]).add("n_lines", "long").add("n_dropped", "long")
    document = F.struct(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
    rebuilt = rows.select("rest", "text", "keys").mapInArrow(_without(min_chars), kinds)
    return rebuilt.select(document.alias("document"), "n_lines", "n_dropped")
