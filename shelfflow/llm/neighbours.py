"""Put each document beside the one that follows it by id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfflow.llm.storage import in_pieces

# Documents are sorted in ranges of about so many; the bounds of the ranges are all that is collected.
ROWS_PER_RANGE = 5_000
MOST_RANGES = 5_000


def range_starts(docs: DataFrame, rows: int = ROWS_PER_RANGE) -> np.ndarray:
    """Ids, smallest first, that cut the documents into ranges of about equal size, however the ids are spread."""
    count, first = docs.agg(F.count("doc_id"), F.min("doc_id")).first()
    if not count:
        return np.zeros(0, np.int64)
    ranges = min(MOST_RANGES, -(-count // rows))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 2 * MOST_RANGES)).first()[0] if shares else []
    return np.unique([first, *cuts]).astype(np.int64)


def with_next_document(docs: DataFrame, rows: int = ROWS_PER_RANGE) -> DataFrame:
    """``doc_id``, ``text``, ``next_text``: the text of the next id, and for the last document that of the first.

    Each range of ids is sorted on its own.  The document that starts a range is sent to
    the range before it as well, so that its last document finds it; texts are shuffled
    once.  A single document is its own next one.  Null texts stay null, rows that
    share an id follow each other in any order, and an empty table gives an empty one.
    """
    starts = range_starts(docs, rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            ids = batch.column("doc_id").to_numpy()
            home = np.searchsorted(starts, ids, side="right") - 1
            guests = np.flatnonzero(starts[home] == ids)
            rows_ = np.concatenate([np.arange(len(ids)), guests])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(rows_)),
                    "text": batch.column("text").take(pa.array(rows_)),
                    "range": np.concatenate([home, (home[guests] - 1) % len(starts)]).astype(np.int32),
                    "guest": np.repeat([False, True], [len(ids), len(guests)]),
                }
            )

    placed = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    placed = placed.mapInArrow(place, "doc_id long, text string, range int, guest boolean")
    following = Window.partitionBy("range").orderBy("guest", "doc_id")
    found = placed.withColumn("next_text", F.lead("text").over(following))
    return found.where(~F.col("guest")).select("doc_id", "text", "next_text")
