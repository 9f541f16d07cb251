"""Read the landed tables with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables that grow with the data; the others are small lookups.
GROWING_TABLES = ("hold_snapshots", "hold_history", "item_states", "record_metadata")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    A landing written as one large file with one row group scans as a single
    task, and everything up to the first shuffle (fingerprinting, broadcast
    joins) would run there.  A landing of many files already scans in
    parallel and is returned unchanged.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (a remote client) read the scan as it is.
        return df
    if partitions < slots:
        # Hashing on (poll, hold) is deterministic on retry without the local sort
        # a round-robin repartition needs, and no (poll, hold) pair is large.
        return df.repartition(slots, "poll_id", "id")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name, binding columns to its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return spread(df) if name == "hold_snapshots" else df


class Landing:
    """The landed tables under one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
