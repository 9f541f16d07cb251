"""Scheduled CSV exports of the flow reports, over a written history if one is given."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.calendar import iso_week_label
from shelfflow.plans.reports import (
    FLOW_COLUMNS,
    flow_by_code,
    flow_by_name,
    last_week_export,
    last_week_parameters,
    weekly_named_series,
)
from shelfflow.session import checkpoint_path
from shelfflow.sources.exports import write_csv_per_group, write_single_csv
from shelfflow.sources.tables import Landing

EXPORT_SUFFIX = "-filled_holds.csv"


def export_flow_by_code(spark: SparkSession, data_dir: str, target_file: str, history: DataFrame | None = None) -> str:
    """Write the all-time flow counts by code as one CSV file."""
    return write_single_csv(flow_by_code(spark, data_dir, history), target_file)


def export_flow_by_name(spark: SparkSession, data_dir: str, target_file: str, history: DataFrame | None = None) -> str:
    """Write the all-time flow counts by location name as one CSV file."""
    return write_single_csv(flow_by_name(spark, data_dir, history), target_file)


def export_last_week(
    spark: SparkSession, data_dir: str, folder: str, run_date: dt.date | str, tz: str = "UTC",
    history: DataFrame | None = None,
) -> str:
    """The scheduled weekly export: ``<label>-filled_holds.csv`` for last week's number."""
    _, label = last_week_parameters(run_date)
    rows = last_week_export(spark, data_dir, run_date=run_date, tz=tz, history=history)
    return write_single_csv(rows, os.path.join(folder, f"{label}{EXPORT_SUFFIX}"))


def export_stored_history(
    spark: SparkSession, data_dir: str, folder: str, run_date: dt.date | str, tz: str = "UTC", history: DataFrame | None = None
) -> DataFrame:
    """Write all three scheduled reports from a stored history, and return their rows.

    ``folder`` gets ``flows-by-code.csv``, ``flows-by-name.csv`` and last week's
    ``<label>-filled_holds.csv``.  Without ``history``, the folder's stored one is used as it is.
    """
    history = Landing(spark, data_dir).hold_history if history is None else history
    week_file = f"{last_week_parameters(run_date)[1]}{EXPORT_SUFFIX}"
    reports = {
        "code": (flow_by_code(spark, data_dir, history), "flows-by-code.csv"),
        "name": (flow_by_name(spark, data_dir, history), "flows-by-name.csv"),
        "week": (last_week_export(spark, data_dir, run_date, tz, history), week_file),
    }
    for rows, name in reports.values():
        write_single_csv(rows, os.path.join(folder, name))
    tagged = [rows.select(F.lit(report).alias("report"), *FLOW_COLUMNS) for report, (rows, _) in reports.items()]
    return reduce(DataFrame.unionByName, tagged)


def stored_history_reports(spark: SparkSession, data_dir: str, run_date: str = "2018-08-14") -> DataFrame:
    """The three reports of the stored history, written as files of a new run."""
    folder = checkpoint_path(spark, "runs", f"exports-{uuid.uuid4().hex}")
    return export_stored_history(spark, data_dir, folder, run_date)


def weekly_exports_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named flow counts for every ISO week of the history, tagged with the week."""
    return weekly_named_series(spark, data_dir)


def export_weekly_backfill(
    spark: SparkSession, data_dir: str, folder: str, history: DataFrame | None = None
) -> list[str]:
    """Write one ``YYYY-wWW-filled_holds.csv`` per ISO week of the history."""
    series = weekly_named_series(spark, data_dir, history)
    named = series.withColumn(
        "_file",
        F.concat(
            F.col("iso_year").cast("string"),
            F.lit("-w"),
            F.lpad(F.col("iso_week").cast("string"), 2, "0"),
            F.lit(EXPORT_SUFFIX),
        ),
    ).select("_file", *FLOW_COLUMNS)
    return write_csv_per_group(named, folder, "_file")


def week_file_name(iso_year: int, iso_week: int) -> str:
    return f"{iso_week_label(iso_year, iso_week)}{EXPORT_SUFFIX}"
