"""Intermediate tables in the shared checkpoint folder, and text columns as bytes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfflow.session import checkpoint_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder that all machines share, and read it back.

    This cuts the lineage, survives lost executors, and lets Spark see the
    table's real size when it chooses between broadcast and shuffle joins.
    """
    path = checkpoint_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(names: Iterable[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots or other signs."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def in_pieces(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``size`` bytes, so that what is made of long texts fits in memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, without decoding them."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
