"""Shelf workload metrics from the landed polls: occupancy, dwell, waits, arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.functions.expressions import hours_between, iso_week, iso_year, utc_date
from shelfflow.operators.capture import ready_filter
from shelfflow.operators.versions import differs, with_previous
from shelfflow.sources.tables import Landing


def ready_sightings(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Landed rows whose status is exactly 'i', 'j' or 'b', with the given columns."""
    return Landing(spark, data_dir).hold_snapshots.where(ready_filter()).select(*columns)


def shelf_occupancy_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holds waiting on each pickup shelf at every poll."""
    ready = ready_sightings(spark, data_dir, ("poll_id", "pickup_location_code", "id"))
    return ready.groupBy("poll_id", "pickup_location_code").agg(F.countDistinct("id").alias("holds"))


def dwell_per_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    ready = ready_sightings(spark, data_dir, ("id", "poll_id", "polled_gmt", "pickup_location_code"))
    per_hold = ready.groupBy("id").agg(
        F.min("polled_gmt").alias("first_ready_gmt"),
        F.max_by("pickup_location_code", F.struct("polled_gmt", "poll_id")).alias("pickup_location_code"),
        F.max("polled_gmt").alias("last_ready_gmt"),
        F.countDistinct("poll_id").alias("ready_polls"),
    )
    return per_hold.select(
        F.col("id").alias("hold_id"),
        "pickup_location_code",
        "first_ready_gmt",
        "last_ready_gmt",
        "ready_polls",
        hours_between("last_ready_gmt", "first_ready_gmt").alias("dwell_hours"),
    )


def dwell_time_per_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each hold sat on the pickup shelf, first to last ready sighting."""
    return dwell_per_hold(spark, data_dir)


def dwell_stats_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median and maximum shelf dwell per pickup location.

    The exact median keeps one counter per distinct dwell value of a location;
    dwell values are differences of poll times, so that set is bounded by the
    poll schedule rather than by the number of holds.
    """
    dwell = dwell_per_hold(spark, data_dir)
    return dwell.groupBy("pickup_location_code").agg(
        F.count(F.lit(1)).alias("holds"),
        F.avg("dwell_hours").alias("mean_hours"),
        F.median("dwell_hours").alias("median_hours"),
        F.max("dwell_hours").alias("max_hours"),
    )


def first_ready(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Each hold's first ready sighting (least polled_gmt), as a struct column ``_f`` of ``columns``."""
    ready = ready_sightings(spark, data_dir, ("id", "poll_id", "polled_gmt", *columns))
    return ready.groupBy("id").agg(
        F.min(F.struct("polled_gmt", "poll_id", *columns)).alias("_f")
    )


def last_ready(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Each hold's last ready sighting (greatest polled_gmt), as a struct column ``_l``."""
    ready = ready_sightings(spark, data_dir, ("id", "poll_id", "polled_gmt", *columns))
    return ready.groupBy("id").agg(F.max(F.struct("polled_gmt", "poll_id", *columns)).alias("_l"))


def placed_to_ready_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait from placing a hold to its first ready sighting, per pickup location and month."""
    firsts = first_ready(spark, data_dir, ("placed_gmt", "pickup_location_code")).select(
        F.col("_f.pickup_location_code").alias("pickup_location_code"),
        F.date_format(utc_date("_f.polled_gmt"), "yyyy-MM").alias("month"),
        hours_between("_f.polled_gmt", "_f.placed_gmt").alias("wait_hours"),
    )
    return firsts.groupBy("pickup_location_code", "month").agg(
        F.count(F.lit(1)).alias("holds"),
        F.avg("wait_hours").alias("mean_wait_hours"),
        F.max("wait_hours").alias("max_wait_hours"),
    )


def daily_ready_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds arriving on each pickup shelf per UTC day (their first ready sighting)."""
    firsts = first_ready(spark, data_dir, ("pickup_location_code",)).select(
        utc_date("_f.polled_gmt").alias("day"), F.col("_f.pickup_location_code").alias("pickup_location_code")
    )
    return firsts.groupBy("day", "pickup_location_code").agg(F.count(F.lit(1)).alias("arrivals"))


def transit_time_per_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each hold was seen in transit before its first ready sighting."""
    snaps = Landing(spark, data_dir).hold_snapshots
    firsts = first_ready(spark, data_dir, ("pickup_location_code",)).select(
        F.col("id").alias("_rid"),
        F.col("_f.polled_gmt").alias("first_ready_gmt"),
        F.col("_f.pickup_location_code").alias("pickup_location_code"),
    )
    transit = snaps.where(F.col("status") == "t").select("id", "polled_gmt")
    earliest = (
        transit.join(firsts, (transit["id"] == firsts["_rid"]) & (transit["polled_gmt"] < firsts["first_ready_gmt"]))
        .groupBy("id", "pickup_location_code", "first_ready_gmt")
        .agg(F.min("polled_gmt").alias("first_transit_gmt"))
    )
    return earliest.select(
        F.col("id").alias("hold_id"),
        "pickup_location_code",
        "first_transit_gmt",
        "first_ready_gmt",
        hours_between("first_ready_gmt", "first_transit_gmt").alias("transit_hours"),
    )


def expired_on_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds still on the shelf after their not-wanted-after date, at their last ready sighting."""
    lasts = last_ready(spark, data_dir, ("pickup_location_code", "expires_gmt"))
    return lasts.where(
        F.col("_l.expires_gmt").isNotNull() & (F.col("_l.expires_gmt") < F.col("_l.polled_gmt"))
    ).select(
        F.col("id").alias("hold_id"),
        F.col("_l.pickup_location_code").alias("pickup_location_code"),
        F.col("_l.expires_gmt").alias("expires_gmt"),
        F.col("_l.polled_gmt").alias("last_ready_gmt"),
        hours_between("_l.polled_gmt", "_l.expires_gmt").alias("overdue_hours"),
    )


def frozen_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ready holds that were frozen, per ISO week (UTC)."""
    ready = ready_sightings(spark, data_dir, ("id", "polled_gmt", "is_frozen"))
    day = utc_date("polled_gmt")
    per_hold = ready.groupBy(iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"), "id").agg(
        F.bool_or(F.coalesce(F.col("is_frozen"), F.lit(False))).alias("_frozen")
    )
    return (
        per_hold.groupBy("iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("ready_holds"), F.count_if("_frozen").alias("frozen_holds"))
        .withColumn("share", F.col("frozen_holds") / F.col("ready_holds"))
    )


def patron_concurrent_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most holds each patron had waiting at one poll, and the first poll reaching it."""
    ready = ready_sightings(spark, data_dir, ("patron_record_id", "poll_id", "id"))
    per_poll = ready.groupBy("patron_record_id", "poll_id").agg(F.countDistinct("id").alias("_n"))
    best = per_poll.groupBy("patron_record_id").agg(F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col("poll_id"))).alias("_b"))
    return best.select(
        "patron_record_id",
        (-F.col("_b.neg_n")).cast("long").alias("max_concurrent"),
        F.col("_b.poll_id").alias("at_poll_id"),
    )


def hold_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive sightings of a hold, per ISO week (UTC)."""
    rows = (
        Landing(spark, data_dir)
        .hold_snapshots.select("id", "poll_id", "polled_gmt", "status")
        .dropDuplicates(["id", "poll_id"])
    )
    steps = with_previous(rows, "id", ["polled_gmt", "poll_id"], ["status"]).where(
        F.col("_has_prev") & differs("status", "_prev_status")
    )
    day = utc_date("polled_gmt")
    return steps.groupBy(
        iso_year(day).alias("iso_year"),
        iso_week(day).alias("iso_week"),
        F.col("_prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def complete_poll_ordinals(times: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """For each distinct instant ``t``: complete polls started before it and at or before it.

    Instants are poll times, so this runs over a set bounded by the poll log.
    """
    polls = poll_runs.where(F.col("status") == "complete").select(
        F.col("started_gmt").alias("t"), F.lit(1).alias("_complete"), F.lit(0).alias("_probe")
    )
    probes = times.select("t").distinct().select("t", F.lit(0).alias("_complete"), F.lit(1).alias("_probe"))
    ordered = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        polls.unionByName(probes)
        .groupBy("t")
        .agg(F.sum("_complete").alias("_at"), F.max("_probe").alias("_probe"))
        .withColumn("complete_upto", F.sum("_at").over(ordered))
        .withColumn("complete_before", F.col("complete_upto") - F.col("_at"))
        .where(F.col("_probe") == 1)
        .select("t", "complete_before", "complete_upto")
    )


def shelf_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous stays of each hold on the shelf, split by complete polls that missed it."""
    t = Landing(spark, data_dir)
    sightings = (
        t.hold_snapshots.where(ready_filter())
        .select(F.col("id").alias("hold_id"), "poll_id", "polled_gmt")
        .dropDuplicates(["hold_id", "poll_id"])
        .join(t.poll_runs.groupBy("poll_id").agg(F.min("started_gmt").alias("started_gmt")), "poll_id", "left")
        .select("hold_id", "poll_id", F.coalesce("started_gmt", "polled_gmt").alias("t"))
    )
    ordinals = complete_poll_ordinals(sightings, t.poll_runs)
    w = Window.partitionBy("hold_id").orderBy("t", "poll_id")
    marked = (
        sightings.join(ordinals, "t")
        .withColumn("_prev_upto", F.lag("complete_upto").over(w))
        .withColumn(
            "_break",
            F.when(F.col("_prev_upto").isNull(), 1)
            .when(F.col("complete_before") > F.col("_prev_upto"), 1)
            .otherwise(0),
        )
        .withColumn("episode", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    )
    return marked.groupBy("hold_id", "episode").agg(
        F.min_by("poll_id", F.struct("t", "poll_id")).alias("first_poll_id"),
        F.max_by("poll_id", F.struct("t", "poll_id")).alias("last_poll_id"),
        F.countDistinct("poll_id").alias("polls"),
    )
