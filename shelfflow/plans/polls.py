"""Audits of the poll log and of how polls landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.functions.expressions import MICROS_PER_HOUR, hours_between, is_ready, row_digest
from shelfflow.schemas import HOLD_SNAPSHOTS
from shelfflow.sources.tables import Landing


def poll_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged poll: rows landed, surplus copies, distinct holds and ready holds.

    Copies are found by a digest within each hold, so no other hold column moves between machines.
    """
    t = Landing(spark, data_dir)
    landed = t.hold_snapshots.select(
        "poll_id", "id", is_ready("status").alias("_ready"), row_digest(HOLD_SNAPSHOTS.fieldNames()).alias("_digest")
    )
    distinct_rows = landed.repartition("id").groupBy("poll_id", "id", "_ready", "_digest").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_hold = distinct_rows.groupBy("poll_id", "id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.max("_ready").alias("_ready")
    )
    per_poll = per_hold.groupBy("poll_id").agg(
        F.sum("_rows").alias("landed_rows"),
        F.sum("_distinct").alias("_distinct_rows"),
        F.count("id").alias("distinct_holds"),
        F.count(F.when(F.col("_ready"), F.col("id"))).alias("ready_holds"),
    )
    # Both sides have at most one row per logged poll.
    return t.poll_runs.select("poll_id", "status").join(per_poll, "poll_id", "left").select(
        "poll_id",
        "status",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("distinct_holds", F.lit(0)).cast("long").alias("distinct_holds"),
        F.coalesce(F.col("landed_rows") - F.col("_distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce("ready_holds", F.lit(0)).cast("long").alias("ready_holds"),
    )


def _hour(c: str) -> F.Column:
    return (F.unix_micros(F.col(c)) / F.lit(MICROS_PER_HOUR)).cast("long")


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose rows landed after rows of polls that started later.

    A later poll ``q`` overtakes ``p`` if ``started_p < started_q`` and ``landed_q < landed_p``,
    whatever the clocks say about starts and landings.  None of the polls that landed before
    ``p`` started after ``latest``, so ``p`` is spread over the hour buckets up to that
    time and joined to the polls starting in them: a range join by bucketing, which
    pairs a late poll only with polls near it, and one on time with none.
    """
    snaps = Landing(spark, data_dir).hold_snapshots
    polls = snaps.groupBy("poll_id").agg(
        F.min("polled_gmt").alias("started"), F.min("landed_gmt").alias("landed")
    )
    # One row per poll.
    before = Window.orderBy(F.unix_micros("landed")).rangeBetween(Window.unboundedPreceding, -1)
    windows = polls.withColumn("latest", F.max("started").over(before)).where(F.col("latest") > F.col("started")).select(
        F.col("poll_id").alias("_p"),
        F.col("started").alias("_p_started"),
        F.col("landed").alias("_p_landed"),
        F.explode(F.sequence(_hour("started"), _hour("latest"))).alias("_bucket"),
    )
    starters = polls.select(
        F.col("poll_id").alias("_q"), F.col("started").alias("_q_started"), F.col("landed").alias("_q_landed"),
        _hour("started").alias("_bucket"),
    )
    overtakes = (
        windows.join(starters, "_bucket")
        .where(
            (F.col("_q") != F.col("_p"))
            & (F.col("_q_started") > F.col("_p_started"))
            & (F.col("_q_landed") < F.col("_p_landed"))
        )
        .groupBy("_p")
        .agg(F.countDistinct("_q").alias("overtaken_by"))
    )
    return polls.join(overtakes, polls["poll_id"] == overtakes["_p"]).select(
        "poll_id",
        "started",
        "landed",
        hours_between("landed", "started").alias("lag_hours"),
        "overtaken_by",
    )
