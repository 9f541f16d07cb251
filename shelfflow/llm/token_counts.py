"""Token counts of every prefix of a text, for length limits and budgets.

A dynamic programme runs over the characters: the last token of a prefix is the one
piece that ends there and may follow the last token of the prefix before it.  Keeping
each prefix's last token and count makes every question about truncation a look-up,
without encoding the text again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.pieces import SPACE, UNIT, Pieces, Remembered
from shelfflow.llm.storage import in_pieces


class PrefixCounter:
    """Exact token counts at every prefix of a text."""

    def __init__(self, model: bytes) -> None:
        self.pieces = Pieces(model)
        self.matches = self.pieces.finder()
        self.known = Remembered()

    def counts(self, text: str) -> list[int]:
        """Tokens of every prefix of a unit, from the empty one on."""
        compatible = self.pieces.compatible
        # The last token of each prefix so far, and how many tokens it has.
        last, counts = [""], [0]
        for before, length in self.matches.iter(text):
            size = len(counts)
            if before < size - 1:
                continue  # this prefix has its last token
            while before >= size:
                # No piece ends here: the character stands for its bytes.
                last.append(text[size - 1])
                counts.append(counts[-1] + len(text[size - 1].encode()))
                size += 1
            start = size - length
            piece = text[start:size]
            if not start or compatible(last[start], piece):
                last.append(piece)
                counts.append(counts[start] + 1)
        for character in text[len(counts) - 1 :]:
            counts.append(counts[-1] + len(character.encode()))
        return counts

    def steps(self, unit: str) -> bytes:
        """How the count changes with each character of a unit, one signed byte each."""
        def find() -> bytes:
            counts = self.counts(unit)
            return array("b", map(sub, counts[1:], counts)).tobytes()

        return self.known.found(unit, find)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of a text, up to the whole."""
        # The model puts one space before every text but the empty one.
        units = UNIT.findall(" " + text.replace(SPACE, " "))
        found = list(map(self.known.get, units))
        if None in found:
            found = [steps or self.steps(unit) for steps, unit in zip(found, units)]
        counts = np.cumsum(np.frombuffer(b"".join(found), np.int8), dtype=np.int64)
        counts[0] = 0
        return counts


def longest_prefix(counts: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    return len(counts) - 1 - int((counts[::-1] <= limit).argmax())


@lru_cache(1)
def shared_counter(model: bytes) -> PrefixCounter:
    """One counter per worker process, so that later tasks find the units of earlier ones."""
    return PrefixCounter(model)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fitting_chars``.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit``
    tokens; it is the whole length where the text fits.  Null and empty texts
    have no tokens.  Repeated rows stay, and an empty table gives an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(model)
        for batch in in_pieces(batches):
            tokens, sizes, fitting = [], [], []
            for text in batch.column("text").to_pylist():
                counts = counter.prefix_counts(text or "")
                tokens.append(int(counts[-1]))
                sizes.append(len((text or "").encode()))
                fitting.append(len(counts) - 1 if tokens[-1] <= limit else longest_prefix(counts, limit))
            columns = {"n_bytes": sizes, "n_tokens": tokens, "fitting_chars": fitting}
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id")} | {k: pa.array(v, pa.int64()) for k, v in columns.items()}
            )

    counted = docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, fitting_chars long"
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
