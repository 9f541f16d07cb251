"""The location lookup: parse a raw tab-separated export and replace the stored lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.sources.tables import Landing
from shelfflow.sources.store import replace_table


def parsed_feed(feed: DataFrame) -> DataFrame:
    """One record per non-empty line: ``line_no, code, name`` and ``keep`` (first line of its code).

    A single trailing carriage return is removed; code is field 1 and name
    field 2 (null when the line has no tab); later fields are discarded.
    Fields are kept exactly, spaces and case included.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, "\t")
    records = feed.select("line_no", "line", text.alias("_text"), fields.alias("_f")).where(F.col("_text") != "")
    first_of_code = Window.partitionBy("code").orderBy("line_no")
    return (
        records.select(
            "line_no",
            "line",
            F.col("_f")[0].alias("code"),
            F.when(F.size("_f") > 1, F.col("_f")[1]).alias("name"),
        )
        .withColumn("keep", F.row_number().over(first_of_code) == 1)
    )


def read_feed_file(spark: SparkSession, path: str) -> DataFrame:
    """A raw tab-separated export as ``line_no, line`` (numbered from 1 in file order).

    Lines are split on new lines only, so a carriage return before one stays
    in the line and is removed by the parser.  Ids from
    ``monotonically_increasing_id`` grow with file position across partitions;
    the lookup export is small, so one ordered window numbers them.
    """
    raw = spark.read.option("lineSep", "\n").text(path).withColumn("_pos", F.monotonically_increasing_id())
    return raw.select(F.row_number().over(Window.orderBy("_pos")).cast("long").alias("line_no"), F.col("value").alias("line"))


def lookup_from_feed(feed: DataFrame) -> DataFrame:
    """The new lookup, one row per code; the first line of a repeated code wins."""
    return parsed_feed(feed).where(F.col("keep")).select("code", "name")


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Lines whose code already appeared on an earlier line, with their line numbers."""
    return parsed_feed(feed).where(~F.col("keep")).select("line_no", "line", "code", "name")


def refresh_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location lookup reloaded from the raw feed, codes unique."""
    return lookup_from_feed(Landing(spark, data_dir).location_feed)


def reload_lookup(feed: DataFrame, lookup_path: str, rejects_path: str) -> int:
    """Replace the stored lookup as a whole with the parsed feed, and write the rejected lines.

    The new lookup is written completely before it replaces the old one.
    Returns the number of codes in the new lookup.
    """
    parsed = parsed_feed(feed).checkpoint()
    parsed.where(~F.col("keep")).select("line_no", "line", "code", "name").coalesce(1).write.mode(
        "overwrite"
    ).parquet(rejects_path)
    lookup = parsed.where(F.col("keep")).select("code", "name")
    replace_table(lookup.coalesce(1), lookup_path)
    return lookup.count()
