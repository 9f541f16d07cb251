"""From when to when each hold was on the shelf in which state, and the shelf at any past instant.

The history stores each content once, so a hold whose pickup moved to another branch
and back looks as if it had stayed there.  Intervals come from all sightings instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.operators.versions import differs
from shelfflow.plans.capture import landed_ready_rows
from shelfflow.plans.history import next_complete_poll
from shelfflow.sources.store import single_writer
from shelfflow.sources.tables import Landing
from shelfflow.sources.versioned import read_version, replace_rows

STATE = ["hash_row", "item_location_code", "s_location_code"]
INTERVALS = (
    "hold_id long, valid_from timestamp, valid_to timestamp, hash_row string, item_location_code string, "
    "s_location_code string, pickup_location_code string"
)


def validity_intervals(sightings: DataFrame, poll_runs: DataFrame, polled: DataFrame | None = None) -> DataFrame:
    """One row per hold and unbroken time in one state; ``valid_to`` is null while it lasts.

    A sighting holds until the hold's next one, or until a complete poll starts that does
    not see it.  Failed polls take no hold off the shelf.  Of sightings at one
    instant, that of the greatest poll counts.  ``polled`` may give the ``polled_gmt`` of all
    polls, where reading them again is cheaper than finding the sightings twice.
    """
    in_order = Window.partitionBy("hold_id").orderBy("polled_gmt", "poll_id")
    seen = sightings.withColumn("next_seen", F.lead("polled_gmt").over(in_order)).where(
        F.col("next_seen").isNull() | (F.col("next_seen") > F.col("polled_gmt"))
    )
    # One row for each time at which anything was seen: bounded by the poll log.
    times = next_complete_poll((seen if polled is None else polled).select(F.col("polled_gmt").alias("t")), poll_runs)
    ended = seen.join(F.broadcast(times), seen["polled_gmt"] == times["t"], "left").withColumn("until", F.least("next_seen", "next_start"))
    changed = ~F.lag("until").over(in_order).eqNullSafe(F.col("polled_gmt"))
    for column in STATE:
        changed = changed | differs(F.col(column), F.lag(column).over(in_order))
    numbered = ended.withColumn("starts", changed.cast("long")).withColumn("stay", F.sum("starts").over(in_order))
    return numbered.groupBy("hold_id", "stay", *STATE, "pickup_location_code").agg(
        F.min("polled_gmt").alias("valid_from"), F.max_by("until", "polled_gmt").alias("valid_to")
    ).select("hold_id", "valid_from", "valid_to", *STATE, "pickup_location_code")


def hold_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hold's times on the shelf, one row per state that it was in."""
    t = Landing(spark, data_dir)
    columns = ["hold_id", "poll_id", "polled_gmt", *STATE, "pickup_location_code"]
    sightings = landed_ready_rows(spark, data_dir, ("polled_gmt",)).select(*columns)
    return validity_intervals(sightings, t.poll_runs, t.hold_snapshots)


def store_intervals(spark: SparkSession, data_dir: str, path: str, files: int = 16) -> None:
    """Write the intervals as a table, ordered by their start, so that a look-up skips later files."""
    with single_writer(spark, path):
        found = hold_validity_intervals(spark, data_dir)
        replace_rows(found.repartitionByRange(files, "valid_from").sortWithinPartitions("valid_from"), path)


def shelf_at(spark: SparkSession, path: str, instant: dt.datetime) -> DataFrame:
    """Which holds were on the shelf at an instant, and in which state, from the stored intervals."""
    stored = read_version(spark, path, INTERVALS)
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant))
    return stored.where((F.col("valid_from") <= F.lit(instant)) & lasting)
