"""Patterns in deliveries: routes that many items travel, and lasting changes of a flow."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.operators.versions import latest_version
from shelfflow.plans.capture import history_after_capture
from shelfflow.plans.reports import weekly_flow_series
from shelfflow.session import checkpoint_root

# Scores closer than this are equal but for rounding.
ROUNDING = 1e-9


def item_stops(latest: DataFrame) -> DataFrame:
    """``record_id``, ``place``, ``code``: where each item has been, in order.

    A stop at the place where the item is already doesn't count.  Where a
    location is unknown a place number is left out.
    """
    order = ["record_id", "modified_epoch", "hold_id", "s_location_code", "pickup_location_code", "hash_row"]
    ends = F.posexplode(F.array("s_location_code", "pickup_location_code")).alias("end", "code")
    stops = latest.where(F.col("record_type_code") == "i").select(*order, ends)
    travelled = Window.partitionBy("record_id").orderBy(*order[1:], "end")
    same = F.col("code").eqNullSafe(F.lag("code").over(travelled)) & F.lag(F.lit(True)).over(travelled).isNotNull()
    moved = stops.withColumn("same", same).where(~F.col("same"))
    return moved.withColumn("place", F.row_number().over(travelled)).where(F.col("code").isNotNull()).select("record_id", "place", "code")


def frequent_routes(stops: DataFrame, min_items: int, min_length: int = 3) -> DataFrame:
    """``route``, ``items``: locations that follow each other in the journeys of at least ``min_items`` items.

    Routes grow by one stop at a time.  A route is only frequent if the route without its
    last stop is, so each round keeps the places where that one starts and drops all others.
    """
    checkpoint_root(stops.sparkSession)
    stops = stops.checkpoint()
    starts = stops.select("record_id", "place", F.array("code").alias("route"))
    length, found = 1, []
    while True:
        following = stops.select("record_id", (F.col("place") - length).alias("place"), "code")
        grown = starts.join(following, ["record_id", "place"]).select(
            "record_id", "place", F.concat("route", F.array("code")).alias("route")
        ).checkpoint()
        length += 1
        counts = grown.select("record_id", "route").distinct().groupBy("route").agg(F.count(F.lit(1)).alias("items"))
        frequent = counts.where(F.col("items") >= min_items).checkpoint()
        if length >= min_length:
            found.append(frequent)
        if frequent.isEmpty():
            break
        starts = grown.join(frequent.select("route"), "route", "left_semi").select("record_id", "place", "route")
    routes = found[0] if found else frequent
    for more in found[1:]:
        routes = routes.unionByName(more)
    return routes


def frequent_delivery_routes(spark: SparkSession, data_dir: str, min_items: int = 5) -> DataFrame:
    """Routes of three or more locations that at least ``min_items`` items have travelled."""
    return frequent_routes(item_stops(latest_version(history_after_capture(spark, data_dir))), min_items)


def best_cuts(series: np.ndarray, cost: float) -> tuple[int, ...]:
    """Where to cut a series of counts so that each stretch has a rate of its own.

    A stretch of L counts with the sum S scores S ln(S / L), and each cut costs
    ``cost``.  Of equal scores the fewest cuts win, then the earliest.
    """
    sums = np.concatenate([[0.0], np.cumsum(series)])
    best, cuts = np.zeros(len(sums)), [()] * len(sums)
    best[0] = cost  # the first stretch has no cut before it
    for end in range(1, len(sums)):
        total, length = sums[end] - sums[:end], end - np.arange(end)
        scores = best[:end] - cost + total * np.log(np.maximum(total, 1) / length)
        top = scores.max()
        ties = np.flatnonzero(scores >= top - ROUNDING * max(1.0, abs(top)))
        options = [(*cuts[start], start) if start else () for start in ties.tolist()]
        best[end], cuts[end] = top, min(options, key=lambda c: (len(c), c))
    return cuts[-1]


def lasting_changes(weekly: DataFrame) -> DataFrame:
    """``week_start``, ``before``, ``after`` of each lasting change in a pair's weekly counts.

    ``weekly`` has the Monday of each week.  Weeks without a row count 0.  A group has at most one
    row for each week of the history.
    """
    first, last = weekly.agg(F.min("monday"), F.max("monday")).first()
    schema = "s_location_code string, pickup_location_code string, week_start date, before double, after double"
    if first is None:
        return weekly.sparkSession.createDataFrame([], schema)
    weeks = (last - first).days // 7 + 1

    def changes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[[(day - first).days // 7 for day in rows["monday"]]] = rows["counted"]
        cuts = best_cuts(series, 2 * np.log(weeks))
        means = [part.mean() for part in np.split(series, cuts)]
        return pd.DataFrame(
            {
                "s_location_code": [key[0]] * len(cuts),
                "pickup_location_code": [key[1]] * len(cuts),
                "week_start": [first + dt.timedelta(weeks=int(c)) for c in cuts],
                "before": means[:-1],
                "after": means[1:],
            },
            dtype=object,
        )

    return weekly.groupBy("s_location_code", "pickup_location_code").applyInPandas(changes, schema)


def flow_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which the flow between two locations rose or fell lastingly."""
    fourth = F.make_date("iso_year", F.lit(1), F.lit(4))  # always in the year's first week
    monday = F.date_add(fourth, (F.col("iso_week") - 1) * 7 - F.weekday(fourth))
    checkpoint_root(spark)
    # Saved, since it is read for its first and last week as well.
    return lasting_changes(weekly_flow_series(spark, data_dir).withColumn("monday", monday).checkpoint())
