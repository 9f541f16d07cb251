"""Capture jobs: fingerprint landed polls, extract ready holds, fold them into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.expressions import row_digest, row_fingerprint
from shelfflow.operators.capture import (
    capture_landed,
    conform_history,
    first_seen_versions,
    ready_filter,
    ready_rows,
)
from shelfflow.schemas import HOLD_SNAPSHOTS
from shelfflow.sources.tables import Landing


def landed_ready_rows(spark: SparkSession, data_dir: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Enriched ready rows of every landed poll, one per (poll, hold)."""
    t = Landing(spark, data_dir)
    return ready_rows(t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups, extra_columns)


def history_after_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with every landed poll folded in (the capture job's result)."""
    t = Landing(spark, data_dir)
    return capture_landed(t.hold_history, t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups)


def row_fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content fingerprint of each landed hold row, one row per (poll, hold)."""
    snaps = Landing(spark, data_dir).hold_snapshots
    return (
        snaps.select("poll_id", F.col("id").alias("hold_id"), row_fingerprint().alias("hash_row"))
        .dropDuplicates(["poll_id", "hold_id"])
    )


def ready_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready holds of every landed poll in the 27 captured columns, one row per (poll, hold)."""
    return landed_ready_rows(spark, data_dir)


def capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history plus every unseen hold version of the landed polls."""
    return history_after_capture(spark, data_dir)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rebuilt from the landed polls alone, with true first-seen stamps."""
    t = Landing(spark, data_dir)
    rebuilt = conform_history(
        first_seen_versions(t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups)
    )
    return rebuilt.select(
        "hold_id",
        "hash_row",
        "s_location_code",
        "pickup_location_code",
        "item_location_code",
        "status",
        "note",
        "expires_epoch",
        "modified_epoch",
    )


def poll_versions(spark: SparkSession, data_dir: str, poll_id: int) -> DataFrame:
    """Hold versions that one poll adds to the history built from all earlier polls.

    Only the poll's own fingerprints are looked up in the earlier polls, by a
    semi-join that Spark broadcasts while one poll's shelf is small.  Any earlier row
    with the same fingerprint has the same record and patron, so it needs no
    metadata join of its own.
    """
    t = Landing(spark, data_dir)
    snaps = t.hold_snapshots
    this_poll = ready_rows(
        snaps.where(F.col("poll_id") == poll_id),
        t.record_metadata,
        t.item_states,
        t.statistic_groups,
        extra_columns=("polled_gmt",),
    ).dropDuplicates(["hash_row"])
    poll_time = snaps.where(F.col("poll_id") == poll_id).select(F.min("polled_gmt")).scalar()
    poll_hashes = this_poll.select("hash_row").distinct()
    earlier = (
        snaps.where(ready_filter() & (F.col("polled_gmt") < poll_time))
        .select(row_fingerprint().alias("hash_row"))
        .join(poll_hashes, "hash_row", "left_semi")
    )
    stored = t.hold_history.select("hash_row").join(poll_hashes, "hash_row", "left_semi")
    seen = earlier.unionByName(stored).distinct()
    return conform_history(this_poll.join(seen, "hash_row", "left_anti"))


def capture_poll(spark: SparkSession, data_dir: str, poll_id: int = 5000) -> DataFrame:
    """One scheduled capture run: the unseen versions of a single poll."""
    return poll_versions(spark, data_dir, poll_id).select(
        "hold_id",
        "hash_row",
        "s_location_code",
        "pickup_location_code",
        "status",
        "note",
        "is_deleted",
        "modified_epoch",
    )


# Reasons a landed row is held back from capture.
QUARANTINE_REASONS = (
    "null_status",
    "unknown_poll",
    "failed_poll",
    "unknown_record",
    "unknown_patron",
    "placed_after_poll",
)


def missing_headers(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Per hold, the record and patron ids of its landed rows that have no header; holds without any are left out."""
    known = records.select("id")
    held = snapshots.select("id", "record_id", "patron_record_id").distinct()
    rec, pat = known.select(F.col("id").alias("_rec_id")), known.select(F.col("id").alias("_pat_id"))
    return (
        held.join(rec, held["record_id"] == rec["_rec_id"], "left")
        .join(pat, held["patron_record_id"] == pat["_pat_id"], "left")
        .where(F.col("_rec_id").isNull() | F.col("_pat_id").isNull())
        .groupBy(F.col("id").alias("_hold_id"))
        .agg(
            F.collect_set(F.when(F.col("_rec_id").isNull(), F.col("record_id"))).alias("_no_record"),
            F.collect_set(F.when(F.col("_pat_id").isNull(), F.col("patron_record_id"))).alias("_no_patron"),
        )
    )


def classified_rows(snapshots: DataFrame, poll_runs: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct rows of ``snapshots`` with ``copies`` and the array ``reasons`` that apply to them.

    The rows move between machines once, to their hold; headers are looked up for each
    hold's different records, not for each sighting.  Columns that no check reads may be left out.
    """
    columns = snapshots.columns
    distinct_rows = snapshots.repartition("id").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    # One row per logged poll.
    polls = F.broadcast(poll_runs.select(F.col("poll_id").alias("_run_id"), F.col("status").alias("_run_status")))
    missing = missing_headers(snapshots, records)
    flagged = distinct_rows.join(missing, distinct_rows["id"] == missing["_hold_id"], "left").join(
        polls, distinct_rows["poll_id"] == polls["_run_id"], "left"
    )

    def without_header(number: str, lacking: str) -> F.Column:
        return F.col(number).isNull() | F.coalesce(F.array_contains(lacking, F.col(number)), F.lit(False))

    checks = [
        ("null_status", F.col("status").isNull()),
        ("unknown_poll", F.col("_run_id").isNull()),
        ("failed_poll", F.col("_run_id").isNotNull() & ~F.col("_run_status").eqNullSafe(F.lit("complete"))),
        ("unknown_record", without_header("record_id", "_no_record")),
        ("unknown_patron", without_header("patron_record_id", "_no_patron")),
        ("placed_after_poll", F.coalesce(F.col("placed_gmt") > F.col("polled_gmt"), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return flagged.select(*columns, "copies", reasons.alias("reasons"))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (poll, hold, reason): how many landed rows fail that check before capture."""
    t = Landing(spark, data_dir)
    checked = ["poll_id", "id", "record_id", "patron_record_id", "status", "placed_gmt", "polled_gmt"]
    others = [c for c in HOLD_SNAPSHOTS.fieldNames() if c not in checked]
    # What no check reads only tells copies from other rows: a digest of it does.
    landed = t.hold_snapshots.select(*checked, row_digest(others).alias("_others"))
    rows = classified_rows(landed, t.poll_runs, t.record_metadata)
    failed = F.transform("reasons", lambda r: F.struct(r.alias("reason"), F.col("copies").alias("n")))
    repeat = F.array(F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("n")))
    found = F.when(F.col("copies") > 1, F.concat(failed, repeat)).otherwise(failed)
    return (
        rows.select("poll_id", F.col("id").alias("hold_id"), F.inline(found))
        .groupBy("poll_id", "hold_id", "reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
    )


def orphan_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready holds that capture drops because their record or patron header is missing."""
    t = Landing(spark, data_dir)
    ready = t.hold_snapshots.where(ready_filter()).select("poll_id", "polled_gmt", "id", "record_id", "patron_record_id")
    known = t.record_metadata.select("id")
    rec = known.select(F.col("id").alias("_rec_id"))
    pat = known.select(F.col("id").alias("_pat_id"))
    flagged = (
        ready.join(rec, ready["record_id"] == rec["_rec_id"], "left")
        .join(pat, ready["patron_record_id"] == pat["_pat_id"], "left")
        .select(
            "poll_id",
            "polled_gmt",
            F.col("id").alias("hold_id"),
            F.col("_rec_id").isNull().alias("no_record"),
            F.col("_pat_id").isNull().alias("no_patron"),
        )
        .where(F.col("no_record") | F.col("no_patron"))
    )
    latest = F.max_by(F.struct("no_record", "no_patron"), F.col("polled_gmt"))
    return (
        flagged.groupBy("hold_id")
        .agg(latest.alias("_l"), F.countDistinct("poll_id").alias("n_polls"))
        .select(
            "hold_id",
            F.when(F.col("_l.no_record") & F.col("_l.no_patron"), "both")
            .when(F.col("_l.no_record"), "record")
            .otherwise("patron")
            .alias("missing"),
            "n_polls",
        )
    )

