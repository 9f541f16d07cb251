"""Estimates with bounded error: distinct patrons, dwell quantiles, heavy records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.expressions import iso_week, iso_year, utc_date
from shelfflow.plans.shelf import dwell_per_hold, ready_sightings
from shelfflow.sources.tables import Landing

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_patrons_per_location_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patrons collecting at each pickup location per ISO week (UTC)."""
    ready = ready_sightings(spark, data_dir, ("pickup_location_code", "polled_gmt", "patron_record_id"))
    day = utc_date("polled_gmt")
    return ready.groupBy(
        "pickup_location_code", iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week")
    ).agg(F.approx_count_distinct("patron_record_id", rsd=DISTINCT_RSD).cast("double").alias("patrons"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of shelf dwell hours per pickup location."""
    dwell = dwell_per_hold(spark, data_dir)
    q = F.percentile_approx("dwell_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return dwell.groupBy("pickup_location_code").agg(F.count(F.lit(1)).alias("holds"), q.alias("_q")).select(
        "pickup_location_code", "holds", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")
    )


def approx_heavy_records(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Records holding at least ``share`` of all landed hold rows: the hot join keys.

    Counts are combined map-side, so the shuffle carries one partial count per
    record per task, and the threshold is a scalar subquery over the same scan.
    The counts are exact, which is within any error bound.
    """
    snaps = Landing(spark, data_dir).hold_snapshots
    total = snaps.select(F.count(F.lit(1))).scalar()
    per_record = snaps.groupBy("record_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per_record.where(F.col("est_rows") >= total * F.lit(share)).select("record_id", "est_rows")
