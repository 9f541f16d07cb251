"""Reports over the captured history: latest versions, listings and flow counts.

Every report resolves each hold of the history to its latest version with ties
kept, and then lists or counts.  Pass ``history``, a table that the capture job
has written, to report on it without reading landed polls; otherwise the report
first folds the folder's landed polls into its stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.functions.calendar import (
    iso_week_bounds,
    iso_week_of,
    last_monday_before,
    parse_date,
    weekly_label,
)
from shelfflow.functions.expressions import (
    days_from_placed,
    epoch_local_date,
    iso_week,
    iso_year,
    local_datetime,
    monday_week_number,
    record_label,
)
from shelfflow.operators.flows import count_flows
from shelfflow.operators.lookup import with_names
from shelfflow.operators.versions import latest_version as latest_rows
from shelfflow.plans.capture import history_after_capture
from shelfflow.sources.tables import Landing

FLOW_COLUMNS = ["s_location_code", "pickup_location_code", "counted"]


def captured_history(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """``history`` if it is given, else the folder's history with all landed polls folded in."""
    return history_after_capture(spark, data_dir) if history is None else history


def latest_history(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Latest version of every hold ever captured, ties kept."""
    return latest_rows(captured_history(spark, data_dir, history))


def latest_version(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Latest version of every hold ever seen, keeping versions tied on the stamp."""
    return latest_history(spark, data_dir, history).select(
        "hash_row", "hold_id", "record_id", "s_location_code", "pickup_location_code", "modified_epoch"
    )


def _detail(latest: DataFrame, tz: str, location_columns: list[str]) -> DataFrame:
    return latest.select(
        "hold_id",
        record_label(F.col("record_type_code"), F.col("record_num")).alias("record_num"),
        *location_columns,
        "pickup_location_code",
        local_datetime("placed_epoch", tz).alias("placed_datetime"),
        local_datetime("modified_epoch", tz).alias("modified_datetime"),
        days_from_placed("modified_epoch", "placed_epoch").alias("days_from_placed"),
    )


def current_holds(spark: SparkSession, data_dir: str, tz: str = "UTC", history: DataFrame | None = None) -> DataFrame:
    """Latest version of each hold with record label, codes, local times and days from placement."""
    return _detail(latest_history(spark, data_dir, history), tz, ["s_location_code"])


def current_holds_named(
    spark: SparkSession, data_dir: str, tz: str = "UTC", history: DataFrame | None = None
) -> DataFrame:
    """The current-holds listing with origin and pickup codes replaced by location names."""
    named = with_names(latest_history(spark, data_dir, history), Landing(spark, data_dir).locations)
    return _detail(named, tz, ["s_location_code"])


def item_pickup_detail(
    spark: SparkSession, data_dir: str, tz: str = "UTC", history: DataFrame | None = None
) -> DataFrame:
    """Latest version of each hold: the item's shelving location against the pickup location."""
    return _detail(
        latest_history(spark, data_dir, history), tz, ["item_location_code", "checkin_statistics_group_name"]
    )


def flow_by_code(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """All-time holds per (check-in location, pickup location) code pair."""
    return count_flows(latest_history(spark, data_dir, history)).select(*FLOW_COLUMNS)


def named_flows(latest: DataFrame, locations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Flow counts after replacing both codes by location names (codes sharing a name merge)."""
    return count_flows(with_names(latest, locations), by=by)


def flow_by_name(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """All-time holds per (origin name, pickup name) pair: the flagship report."""
    t = Landing(spark, data_dir)
    return named_flows(latest_history(spark, data_dir, history), t.locations).select(*FLOW_COLUMNS)


def weekly_flow(
    spark: SparkSession, data_dir: str, week: int = 42, tz: str = "UTC", history: DataFrame | None = None
) -> DataFrame:
    """Named flow counts for one Monday-based week number, in any year.

    The week filter comes first: a hold counts in every matching week in which
    it gained a version, at its latest version within that week.
    """
    t = Landing(spark, data_dir)
    in_week = captured_history(spark, data_dir, history).where(
        monday_week_number(epoch_local_date("modified_epoch", tz)) == F.lit(week)
    )
    return named_flows(latest_rows(in_week), t.locations).select(*FLOW_COLUMNS)


def iso_weekly_flow(
    spark: SparkSession, data_dir: str, iso_year: int = 2019, iso_week: int = 42, tz: str = "UTC",
    history: DataFrame | None = None,
) -> DataFrame:
    """Named flow counts for one true ISO week, as a half-open epoch range that prunes the scan."""
    t = Landing(spark, data_dir)
    lo, hi = iso_week_bounds(iso_year, iso_week, tz)
    in_week = captured_history(spark, data_dir, history).where(
        (F.col("modified_epoch") >= F.lit(lo)) & (F.col("modified_epoch") < F.lit(hi))
    )
    return named_flows(latest_rows(in_week), t.locations).select(*FLOW_COLUMNS)


def last_week_parameters(run_date: dt.date | str) -> tuple[int, str]:
    """Week number and file label of the scheduled weekly export run on ``run_date``.

    The week is the ISO week of the latest Monday strictly before the run date;
    the label is that Monday's calendar year, ``-w`` and the two-digit week.
    """
    monday = last_monday_before(parse_date(run_date))
    return iso_week_of(monday), weekly_label(monday)


def last_week_export(
    spark: SparkSession, data_dir: str, run_date: dt.date | str = "2019-10-22", tz: str = "UTC",
    history: DataFrame | None = None,
) -> DataFrame:
    """Rows of the scheduled weekly export: the weekly flow for last week's number."""
    week, _ = last_week_parameters(run_date)
    return weekly_flow(spark, data_dir, week=week, tz=tz, history=history)


def _with_iso_week(df: DataFrame, epoch: str = "modified_epoch") -> DataFrame:
    day = epoch_local_date(epoch, "UTC")
    return df.withColumn("iso_year", iso_year(day)).withColumn("iso_week", iso_week(day))


def weekly_flow_series(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Flow counts by code for every ISO week of the history (UTC), as a time series."""
    weekly = _with_iso_week(captured_history(spark, data_dir, history))
    latest = latest_rows(weekly, key=["iso_year", "iso_week", "hold_id"])
    return count_flows(latest, by=("iso_year", "iso_week")).select("iso_year", "iso_week", *FLOW_COLUMNS)


def weekly_named_series(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Named flow counts for every ISO week of the history (UTC)."""
    t = Landing(spark, data_dir)
    weekly = _with_iso_week(captured_history(spark, data_dir, history))
    latest = latest_rows(weekly, key=["iso_year", "iso_week", "hold_id"])
    return named_flows(latest, t.locations, by=("iso_year", "iso_week")).select(
        "iso_year", "iso_week", *FLOW_COLUMNS
    )


def monthly_flow_by_name(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Named flow counts for each calendar month (UTC) of the history."""
    t = Landing(spark, data_dir)
    monthly = captured_history(spark, data_dir, history).withColumn(
        "month", F.date_format(epoch_local_date("modified_epoch", "UTC"), "yyyy-MM")
    )
    latest = latest_rows(monthly, key=["month", "hold_id"])
    return named_flows(latest, t.locations, by=("month",)).select("month", *FLOW_COLUMNS)


def top_destinations_per_origin(
    spark: SparkSession, data_dir: str, top: int = 3, history: DataFrame | None = None
) -> DataFrame:
    """The busiest pickup names of each origin name by all-time named flow."""
    flows = flow_by_name(spark, data_dir, history).where(
        F.col("pickup_location_code").isNotNull() & (F.col("counted") > 0)
    )
    w = Window.partitionBy("s_location_code").orderBy(F.desc("counted"), F.asc("pickup_location_code"))
    return (
        flows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("s_location_code", "rank", "pickup_location_code", "counted")
    )


def flow_matrix(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Origin-by-destination matrix: per origin code, a map of pickup code to count."""
    flows = flow_by_code(spark, data_dir, history).where(F.col("pickup_location_code").isNotNull())
    return flows.groupBy("s_location_code").agg(
        F.map_from_entries(F.collect_list(F.struct("pickup_location_code", "counted"))).alias("by_pickup"),
        F.sum("counted").cast("long").alias("total"),
    )


def popular_records(spark: SparkSession, data_dir: str, top: int = 20, history: DataFrame | None = None) -> DataFrame:
    """The records with the most distinct holds across the whole history."""
    t = Landing(spark, data_dir)
    per_record = (
        captured_history(spark, data_dir, history)
        .groupBy("record_id")
        .agg(F.countDistinct("hold_id").alias("holds"))
    )
    # A global top-k: each task keeps its own top rows, then one merge of k rows per task.
    leaders = per_record.orderBy(F.desc("holds"), F.asc("record_id")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("holds"), F.asc("record_id"))).cast("int")
    )
    types = t.record_metadata.select(F.col("id").alias("record_id"), "record_type_code")
    # The leaders are at most ``top`` rows, so they are the broadcast side.
    return (
        types.join(F.broadcast(ranked), "record_id", "right")
        .select("rank", "record_id", "record_type_code", "holds")
    )


def flow_by_agency(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """All-time item-hold flow from owning agency to pickup location."""
    items = latest_history(spark, data_dir, history).where(F.col("record_type_code") == "i")
    return count_flows(items, origin="agency_code_num").select(
        "agency_code_num", "pickup_location_code", "counted"
    )


def consortium_flow(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Consortium and interlibrary-loan holds by partner library and partner pickup code."""
    partner = latest_history(spark, data_dir, history).where((F.col("is_ir") == 1) | (F.col("is_ill") == 1))
    return partner.groupBy("ir_print_name", "ir_pickup_location_code", "is_ill").agg(
        F.countDistinct("hold_id").alias("holds")
    )


def origin_pickup_same_branch(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Per pickup location, the share of latest holds whose item came from that same location."""
    both = latest_history(spark, data_dir, history).where(
        F.col("s_location_code").isNotNull() & F.col("pickup_location_code").isNotNull()
    )
    return (
        both.groupBy("pickup_location_code")
        .agg(
            F.count(F.lit(1)).alias("holds"),
            F.count_if(F.col("s_location_code") == F.col("pickup_location_code")).alias("local_holds"),
        )
        .withColumn("local_share", F.col("local_holds") / F.col("holds"))
    )


def unknown_location_codes(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Origin and pickup codes used by the history that the location lookup cannot name."""
    t = Landing(spark, data_dir)
    history = captured_history(spark, data_dir, history)
    used = history.select(
        F.explode(
            F.array(
                F.struct(F.col("s_location_code").alias("code"), F.lit("origin").alias("role")),
                F.struct(F.col("pickup_location_code").alias("code"), F.lit("pickup").alias("role")),
            )
        ).alias("u")
    ).select("u.code", "u.role").where(F.col("code").isNotNull())
    # Count first (one row per code and role), then test the few distinct codes.
    counted = used.groupBy("code", "role").agg(F.count(F.lit(1)).alias("n_versions"))
    known = t.locations.select("code")
    return counted.join(known, "code", "left_anti").select("code", "role", "n_versions")


def patron_pickup_diversity(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Per patron: holds, distinct pickup locations, and the most holds updated on one UTC day."""
    latest = latest_history(spark, data_dir, history).withColumn("_day", epoch_local_date("modified_epoch", "UTC"))
    totals = latest.groupBy("patron_record_id").agg(
        F.countDistinct("hold_id").alias("holds"),
        F.countDistinct("pickup_location_code").alias("pickup_locations"),
    )
    busiest = (
        latest.groupBy("patron_record_id", "_day")
        .agg(F.countDistinct("hold_id").alias("_n"))
        .groupBy("patron_record_id")
        .agg(F.max("_n").alias("max_same_day"))
    )
    return totals.join(busiest, "patron_record_id").select(
        "patron_record_id", "holds", "pickup_locations", "max_same_day"
    )


def versions_per_day(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """New hold versions, holds, and first versions captured per UTC day."""
    history = captured_history(spark, data_dir, history).withColumn(
        "day", epoch_local_date("modified_epoch", "UTC")
    )
    per_day = history.groupBy("day").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("hold_id").alias("holds")
    )
    firsts = (
        history.groupBy("hold_id")
        .agg(F.min("modified_epoch").alias("_first"))
        .groupBy(epoch_local_date("_first", "UTC").alias("day"))
        .agg(F.count(F.lit(1)).alias("first_versions"))
    )
    return (
        per_day.join(firsts, "day", "left")
        .select("day", "versions", "holds", F.coalesce("first_versions", F.lit(0)).cast("long").alias("first_versions"))
    )
