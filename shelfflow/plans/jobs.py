"""Jobs that write tables: capture into a stored history, rebuild it, reload the lookup.

The history table is a Parquet folder with the 30 history columns.  Captures
append only fingerprints the table does not hold yet, so replaying the same
polls adds nothing; one writer at a time is enforced with a lock file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.operators.capture import conform_history, first_seen_versions, versions_within_polls
from shelfflow.plans.capture import classified_rows
from shelfflow.schemas import HOLD_SNAPSHOTS
from shelfflow.session import checkpoint_root
from shelfflow.sources.landing import landed_tables
from shelfflow.sources.store import replace_table, single_writer
from shelfflow.sources.tables import Landing
from shelfflow.sources.versioned import append_rows
from shelfflow.streaming.landing import ensure_history, stored_fingerprints


def read_landed_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll files (one or many), bound to the landed-row schema."""
    return spark.read.schema(HOLD_SNAPSHOTS).parquet(path)


def append_unseen(
    spark: SparkSession, history_path: str, find: Callable[[DataFrame], DataFrame], seed: DataFrame | None = None
) -> int:
    """Append the captured rows that ``find`` gives for the stored fingerprints; returns their number.

    Creates the table (from ``seed`` or empty) if it is absent, and keeps other
    writers out.  Stored fingerprints are never updated.
    """
    checkpoint_root(spark)
    with single_writer(spark, history_path):
        ensure_history(spark, history_path, seed)
        unseen = conform_history(find(stored_fingerprints(spark, history_path))).checkpoint()
        found = unseen.count()
        if found:
            append_rows(unseen, history_path)
        return found


def capture_into(
    spark: SparkSession,
    snapshots: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    history_path: str,
    seed: DataFrame | None = None,
) -> int:
    """Append the unseen hold versions of ``snapshots`` to the history; returns their number."""
    find = lambda stored: first_seen_versions(snapshots, records, item_states, groups, stored=stored)
    return append_unseen(spark, history_path, find, seed)


def capture_landing(spark: SparkSession, data_dir: str, history_path: str, poll_id: int | None = None) -> int:
    """The capture job over the landed tables in ``data_dir``; one poll if ``poll_id`` is given.

    The stored legacy history seeds the table the first time it is created.
    """
    t = Landing(spark, data_dir)
    snaps = t.hold_snapshots if poll_id is None else t.hold_snapshots.where(F.col("poll_id") == poll_id)
    return capture_into(
        spark, snaps, t.record_metadata, t.item_states, t.statistic_groups, history_path, seed=t.hold_history
    )


def capture_polls(
    spark: SparkSession, landing_dir: str, history_path: str, poll_id: int | None = None, seed: DataFrame | None = None
) -> int:
    """The capture job over landed source tables, joined within each poll; one poll if ``poll_id`` is given."""
    tables = landed_tables(spark, landing_dir, poll_id)
    return append_unseen(spark, history_path, lambda stored: versions_within_polls(**tables, stored=stored), seed)


def rebuild_history(spark: SparkSession, data_dir: str, history_path: str) -> str | None:
    """Rebuild the history from the landed polls alone and swap it in when complete.

    Returns where the previous table was kept, if there was one.
    """
    t = Landing(spark, data_dir)
    rebuilt = conform_history(
        first_seen_versions(t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups)
    )
    with single_writer(spark, history_path):
        return replace_table(rebuilt, history_path)


def quarantine_snapshots(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Split the landed rows before capture: passing rows to ``clean_path``, the rest aside.

    Passing rows (no reason other than being a repeat) are written once each;
    quarantined rows are written once each with their ``reasons`` and the
    number of landed ``copies``.  Both tables are replaced only when complete.
    Returns the row counts of the two tables.
    """
    t = Landing(spark, data_dir)
    checkpoint_root(spark)
    rows = classified_rows(t.hold_snapshots, t.poll_runs, t.record_metadata).checkpoint()
    clean = rows.where(F.size("reasons") == 0).select(*HOLD_SNAPSHOTS.fieldNames())
    held = rows.where(F.size("reasons") > 0)
    replace_table(clean, clean_path)
    replace_table(held, quarantine_path)
    return clean.count(), held.count()
