"""How long holds wait on the shelf until patrons collect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.functions.expressions import floor_div
from shelfflow.operators.capture import ready_filter
from shelfflow.sources.tables import Landing

MICROS_PER_HALF_HOUR = 1_800_000_000


def waiting_times(holds: DataFrame, polls: DataFrame) -> DataFrame:
    """``pickup_location_code``, ``hours``, ``was_collected`` of each hold that arrived after the first poll.

    ``polls`` has ``poll_id`` and ``started_gmt`` of polls that were read in full.  A hold
    is collected at the first poll that no longer sees it.  It is an open case if no
    such poll has run or the hold had expired by then: its patron waited at least
    until it was last seen.
    """
    # One row per poll.
    in_order = Window.orderBy("started_gmt", "poll_id")
    log = polls.select(
        "poll_id", "started_gmt", F.row_number().over(in_order).alias("turn"), F.lead("started_gmt").over(in_order).alias("next_start")
    )
    sighting = F.struct("turn", "started_gmt", "next_start", "expires_gmt", "pickup_location_code")
    seen = (
        holds.where(ready_filter())
        .join(log, "poll_id")
        .groupBy("id")
        .agg(F.min(sighting).alias("first"), F.max(sighting).alias("last"))
        .where(F.col("first.turn") > 1)
    )
    expired = F.coalesce(F.col("last.expires_gmt") < F.col("last.started_gmt"), F.lit(False))
    collected = F.col("last.next_start").isNotNull() & ~expired
    until = F.when(collected, F.col("last.next_start")).otherwise(F.col("last.started_gmt"))
    waited = F.unix_micros(until) - F.unix_micros(F.col("first.started_gmt"))
    return seen.select(
        F.col("first.pickup_location_code").alias("pickup_location_code"),
        floor_div(waited + F.lit(MICROS_PER_HALF_HOUR), 2 * MICROS_PER_HALF_HOUR).alias("hours"),
        collected.alias("was_collected"),
    )


def still_waiting(cases: DataFrame) -> DataFrame:
    """The share of holds that wait longer than each number of hours, by product-limit estimates.

    Open cases count among those at risk as long as they were seen waiting, so they
    neither shorten nor lengthen the estimate.
    """
    # One row per location and hour: what a window holds is bounded by the length of a wait.
    counted = cases.groupBy("pickup_location_code", "hours").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if("was_collected").alias("collected")
    )
    rising = Window.partitionBy("pickup_location_code").orderBy("hours")
    longer = Window.partitionBy("pickup_location_code").orderBy(F.desc("hours"))
    at_risk = counted.withColumn("at_risk", F.sum("cases").over(longer)).where("collected > 0")
    share = F.product(1 - F.col("collected") / F.col("at_risk")).over(rising)
    return at_risk.select("pickup_location_code", "hours", "at_risk", "collected", share.alias("still_waiting"))


def time_to_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup location, the share of holds still waiting after so many hours."""
    t = Landing(spark, data_dir)
    polls = t.source_polls.where(F.col("finished_gmt").isNotNull())
    return still_waiting(waiting_times(t.source_holds, polls))
