"""Shelf occupancy forecast: next week's daily holds waiting per pickup location.

Daily occupancy is the mean, over a day's complete polls, of the distinct
ready holds per pickup shelf (failed polls carry partial rows and are left
out).  Each of the next seven days is forecast as the shelf's mean over all
earlier days of that weekday; a day with complete polls but no holds at the
shelf counts as zero.  A weekday that was never polled takes the mean of all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.expressions import utc_date
from shelfflow.operators.capture import ready_filter
from shelfflow.sources.tables import Landing

HORIZON_DAYS = 7


def daily_occupancy(snapshots: DataFrame, complete: DataFrame) -> DataFrame:
    """``day``, ``pickup_location_code``, ``mean_holds`` over the complete polls of each day."""
    days = complete.groupBy("day").agg(F.count("*").alias("polls"))
    per_poll = (
        snapshots.where(ready_filter())
        .join(complete, "poll_id")
        .groupBy("poll_id", "day", "pickup_location_code")
        .agg(F.countDistinct("id").alias("holds"))
    )
    summed = per_poll.groupBy("day", "pickup_location_code").agg(F.sum("holds").alias("holds"))
    return summed.join(days, "day").select("day", "pickup_location_code", (F.col("holds") / F.col("polls")).alias("mean_holds"))


def shelf_occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holds waiting for each of the next seven days: seven rows per pickup location."""
    t = Landing(spark, data_dir)
    complete = (
        t.poll_runs.where(F.col("status") == "complete")
        .select("poll_id", utc_date("started_gmt").alias("day"))
        .dropDuplicates(["poll_id"])
    )
    polled = complete.select("day").distinct()
    # One row: the last polled day, and the number of polled days per weekday (Monday first).
    log = polled.agg(
        F.max("day").alias("last_day"), F.array(*[F.count_if(F.weekday("day") == k) for k in range(7)]).alias("days")
    ).first()
    if log.last_day is None:
        return spark.createDataFrame([], "pickup_location_code string, day date, forecast_holds double, basis_days long")
    sums = [F.sum(F.when(F.weekday("day") == k, F.col("mean_holds")).otherwise(0.0)) for k in range(7)]
    shelves = daily_occupancy(t.hold_snapshots, complete).groupBy("pickup_location_code").agg(
        F.array(*sums).alias("sums"), (F.sum("mean_holds") / sum(log.days)).alias("mean")
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    weekday, days = F.weekday("day"), F.array(*map(F.lit, log.days))
    return (
        shelves.withColumn("ahead", ahead)
        .withColumn("day", F.date_add(F.lit(log.last_day), F.col("ahead")))
        .withColumn("basis_days", F.get(days, weekday).cast("long"))
        .select(
            "pickup_location_code",
            "day",
            F.coalesce(F.try_divide(F.get("sums", weekday), F.col("basis_days")), F.col("mean")).alias("forecast_holds"),
            "basis_days",
        )
    )
