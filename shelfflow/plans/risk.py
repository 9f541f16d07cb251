"""No-show risk: how likely a ready hold expires on the shelf uncollected.

Outcomes come from the shelf history itself.  A hold has left the shelf
when a complete poll ran after its last ready sighting; it was a no-show if
that last sighting was at or after its not-wanted-after date (it expired on
the shelf), and collected otherwise.  Holds still on the shelf have no
outcome yet.

Each hold is scored with an empirical-Bayes rate over the holds that had left
before it became ready: the patron's no-show rate, shrunk toward the pickup
location's rate, itself shrunk toward the overall rate.  So a score never
depends on the hold's own outcome or on anything later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.plans.history import next_complete_poll
from shelfflow.sources.tables import Landing

# Pseudo-counts of the shrinkage: patron toward location, location toward overall.
PATRON_PRIOR = 5.0
LOCATION_PRIOR = 20.0


def hold_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hold with ready sightings: its last ready row and its outcome (1, 0 or null)."""
    t = Landing(spark, data_dir)
    ids = t.record_metadata.select("id")
    ready = t.hold_snapshots.where(F.col("status").isin("i", "j", "b"))
    # One row per poll, numbered in time.
    polls = ready.select("polled_gmt", "poll_id").distinct().withColumn(
        "turn", F.row_number().over(Window.orderBy("polled_gmt", "poll_id"))
    )
    # A hold looks the same in most polls: its sightings are reduced to its different looks
    # before they meet the headers, so a record with many holds fills no task.
    looks = (
        ready.join(F.broadcast(polls), ["polled_gmt", "poll_id"])
        .groupBy("id", "record_id", "patron_record_id", "pickup_location_code", "expires_gmt")
        .agg(F.max("turn").alias("turn"), F.max("polled_gmt").alias("last_gmt"), F.min("polled_gmt").alias("first_gmt"))
    )
    kept = looks.join(ids.withColumnRenamed("id", "record_id"), "record_id", "left_semi").join(
        ids.withColumnRenamed("id", "patron_record_id"), "patron_record_id", "left_semi"
    )
    last = kept.groupBy(F.col("id").alias("hold_id")).agg(
        F.max(F.struct("turn", "last_gmt", "patron_record_id", "pickup_location_code", "expires_gmt")).alias("_l"),
        F.min("first_gmt").alias("first_ready_gmt"),
    ).select(
        "hold_id",
        "first_ready_gmt",
        F.col("_l.patron_record_id").alias("patron_record_id"),
        F.col("_l.pickup_location_code").alias("pickup_location_code"),
        F.col("_l.last_gmt").alias("last_ready_gmt"),
        F.col("_l.expires_gmt").alias("expires_gmt"),
    )
    departures = next_complete_poll(last.select(F.col("last_ready_gmt").alias("t")), t.poll_runs)
    expired = F.col("expires_gmt").isNotNull() & (F.col("last_ready_gmt") >= F.col("expires_gmt"))
    return last.join(departures, last["last_ready_gmt"] == departures["t"], "left").select(
        "hold_id",
        "patron_record_id",
        "pickup_location_code",
        "last_ready_gmt",
        "expires_gmt",
        "first_ready_gmt",
        F.col("next_start").alias("left_gmt"),
        F.when(F.col("next_start").isNull(), F.lit(None)).otherwise(expired.cast("int")).alias("no_show"),
    )


def with_earlier_outcomes(holds: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_k``: decided holds and no-shows of the same ``keys`` before each hold.

    Both kinds of time are poll times, so counts per key and time come first and
    the window holds at most one row per key and poll, however many holds a key has.
    """
    left = holds.where(F.col("left_gmt").isNotNull()).select(*keys, F.col("left_gmt").alias("t"), "no_show")
    ready = holds.select(*keys, F.col("first_ready_gmt").alias("t"), F.lit(None).cast("int").alias("no_show"))
    earlier = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        left.unionByName(ready)
        .groupBy(*keys, "t")
        .agg(F.count("no_show").alias("n"), F.sum("no_show").alias("k"))
        .select(
            *[F.col(c).alias(f"_{c}") for c in keys],
            F.col("t").alias("_t"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{name}_n"),
            F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias(f"{name}_k"),
        )
    )
    same = F.col("first_ready_gmt") == F.col("_t")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return holds.join(counts, same).drop("_t", *[f"_{c}" for c in keys])


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score in [0, 1] for every hold seen ready, with its outcome where known."""
    holds = hold_outcomes(spark, data_dir)
    for keys, name in (([], "all"), (["pickup_location_code"], "location"), (["patron_record_id"], "patron")):
        holds = with_earlier_outcomes(holds, keys, name)
    overall = F.coalesce(F.try_divide("all_k", "all_n"), F.lit(0.0))
    location = (F.col("location_k") + LOCATION_PRIOR * overall) / (F.col("location_n") + LOCATION_PRIOR)
    risk = (F.col("patron_k") + PATRON_PRIOR * location) / (F.col("patron_n") + PATRON_PRIOR)
    return holds.select(
        "hold_id",
        "patron_record_id",
        "pickup_location_code",
        "last_ready_gmt",
        "expires_gmt",
        F.col("no_show").cast("int").alias("no_show"),
        risk.cast("double").alias("risk"),
    )
