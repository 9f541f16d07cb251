"""Named views over the landed tables, for ad-hoc SQL with ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfflow.plans.capture import history_after_capture
from shelfflow.plans.reports import current_holds, latest_history
from shelfflow.schemas import TABLES
from shelfflow.sources.tables import read_table


def register_views(spark: SparkSession, data_dir: str, tz: str = "UTC") -> list[str]:
    """Register the landed tables and the derived relations as temporary views.

    Views: every landed table under its own name, ``captured_history`` (the
    history after capture), ``latest_versions`` and ``on_holdshelf`` (the
    current-holds listing).  Views are lazy: each query re-plans from the files.
    """
    names = []
    for name in TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    derived = {
        "captured_history": history_after_capture(spark, data_dir),
        "latest_versions": latest_history(spark, data_dir),
        "on_holdshelf": current_holds(spark, data_dir, tz),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
