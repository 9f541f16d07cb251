"""Land the operational source tables at each poll.

A poll reads the hold, record header, item and statistics-group tables and
writes them under the landing folder, each poll in its own ``poll_id=<n>``
partition.  Hold rows carry the poll's id, the poll's transaction time and
the landing time, which is exactly the landed-row layout the capture reads.
All holds are landed, not only ready ones, so later jobs can see transitions.

Sources are read through a function ``read(name) -> DataFrame``; ``jdbc_reader``
builds one for a database (partitioned reads with a fetch size), and any
other reader (Parquet exports, a catalog) works the same way.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfflow.schemas import HOLD_COLUMNS, HOLD_SNAPSHOTS, SOURCE_GROUPS, SOURCE_ITEMS, SOURCE_RECORDS
from shelfflow.session import checkpoint_root
from shelfflow.sources.store import path_exists
from shelfflow.sources.tables import read_table

SOURCE_TABLES = ("hold", "record_metadata", "item_record", "statistic_group")
# Each source table, and the export that has it as of each poll.
EXPORTED_TABLES = dict(zip(SOURCE_TABLES, ("source_holds", "source_records", "source_items", "source_groups")))
# The log of polls whose tables have all been landed.
LANDED_POLLS = "landed_polls"
# A poll's rows of one table are written to at most so many files.
FILES_PER_POLL = 16
# Rows per round trip when reading from a database.
FETCH_SIZE = 5000


def jdbc_reader(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    tables: dict[str, str],
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
) -> Callable[[str], DataFrame]:
    """A reader over a database: ``tables`` maps a source name to a table or a subquery.

    ``partitioning`` gives, per source name, ``(column, lower, upper, partitions)``
    so that large tables are read by several executors in parallel.
    """
    props = {"fetchsize": str(FETCH_SIZE), **properties}

    def read(name: str) -> DataFrame:
        if partitioning and name in partitioning:
            column, lower, upper, parts = partitioning[name]
            return spark.read.jdbc(url, tables[name], column, lower, upper, parts, properties=props)
        return spark.read.jdbc(url, tables[name], properties=props)

    return read


def landed_holds(holds: DataFrame, poll_id: int, polled_at: dt.datetime, landed_at: dt.datetime) -> DataFrame:
    """Hold rows stamped with their poll, in the landed-row layout."""
    return holds.select(
        F.lit(poll_id).cast("long").alias("poll_id"),
        F.lit(polled_at).cast("timestamp").alias("polled_gmt"),
        F.lit(landed_at).cast("timestamp").alias("landed_gmt"),
        *[F.col(c).cast(t) for c, t in [(f.name, f.dataType) for f in HOLD_SNAPSHOTS.fields[3:]]],
    )


def land_poll(
    read: Callable[[str], DataFrame],
    landing_dir: str,
    poll_id: int,
    polled_at: dt.datetime,
    landed_at: dt.datetime | None = None,
) -> dict[str, str]:
    """Land one poll of the four source tables; returns the folders written per table.

    Each table is read once and written to its poll's partition, replacing a
    previous landing of the same poll so a retried poll does not land twice.
    """
    landed_at = landed_at or dt.datetime.now(dt.timezone.utc)
    written = {}
    for name in SOURCE_TABLES:
        df = read(name)
        if name == "hold":
            df = landed_holds(df.select(*HOLD_COLUMNS), poll_id, polled_at, landed_at)
        else:
            df = df.withColumn("poll_id", F.lit(poll_id).cast("long")).withColumn("polled_gmt", F.lit(polled_at))
        path = os.path.join(landing_dir, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("poll_id")
            .parquet(path)
        )
        written[name] = path
    return written


def read_landed_holds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed poll of the hold table, in the landed-row layout."""
    return spark.read.parquet(os.path.join(landing_dir, "hold")).select(*HOLD_SNAPSHOTS.fieldNames())


def land_exports(spark: SparkSession, data_dir: str, landing_dir: str) -> list[int]:
    """Land the polls that a log of source exports lists and that have not been landed; returns their ids.

    ``data_dir`` holds the log and the four tables as they stood at each export.  An export
    that broke off carries only part of its rows and is not landed.  Repeated rows are
    landed once.  Each table takes one job for all polls.
    """
    polls = read_table(spark, data_dir, "source_polls").where(F.col("finished_gmt").isNotNull())
    polls = polls.select("poll_id", F.col("started_gmt").alias("polled_gmt")).dropDuplicates(["poll_id"])
    log = os.path.join(landing_dir, LANDED_POLLS)
    if path_exists(spark, log):
        polls = polls.join(spark.read.schema(polls.schema).parquet(log), "poll_id", "left_anti")
    checkpoint_root(spark)
    polls = polls.checkpoint()
    for name, exported in EXPORTED_TABLES.items():
        key = {"hold": "id", "record_metadata": "id", "item_record": "record_id", "statistic_group": "code"}[name]
        rows = read_table(spark, data_dir, exported).dropDuplicates(["poll_id", key]).join(polls, "poll_id")
        if name == "hold":
            rows = rows.withColumn("landed_gmt", F.current_timestamp()).select(*HOLD_SNAPSHOTS.fieldNames())
        (
            rows.repartition("poll_id", F.pmod(F.xxhash64(key), F.lit(FILES_PER_POLL)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("poll_id")
            .parquet(os.path.join(landing_dir, name))
        )
    # The log comes last: a poll counts as landed once all its tables have been written.
    polls.coalesce(1).write.mode("append").parquet(log)
    return [r["poll_id"] for r in polls.select("poll_id").orderBy("poll_id").collect()]


def landed_tables(spark: SparkSession, landing_dir: str, poll_id: int | None = None) -> dict[str, DataFrame]:
    """The landed polls as the tables that a capture within polls reads; one poll's if ``poll_id`` is given."""

    def landed(name: str, schema: T.StructType) -> DataFrame:
        df = spark.read.parquet(os.path.join(landing_dir, name)).to(schema)
        return df if poll_id is None else df.where(F.col("poll_id") == poll_id)

    return {
        "holds": landed("hold", HOLD_SNAPSHOTS),
        "records": landed("record_metadata", SOURCE_RECORDS),
        "items": landed("item_record", SOURCE_ITEMS),
        "groups": landed("statistic_group", SOURCE_GROUPS),
    }
