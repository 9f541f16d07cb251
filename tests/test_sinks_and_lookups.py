"""CSV exports round-trip exactly; the location feed reloads with unique codes."""

from __future__ import annotations

import csv
import os

from shelfflow.plans import exports
from shelfflow.sources import exports as sinks
from shelfflow.sources import locations
from tests.builders import write_tables


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def test_single_csv_round_trip_and_replace(spark, scratch):
    # Values made up for the test: quotes, commas, spaces, new lines, empty text and null.
    rows = [('a "quoted", name', " padded ", 3), ("", None, 0), ("line\nbreak", "x", 1)]
    df = spark.createDataFrame(rows, "s_location_code string, pickup_location_code string, counted long")
    target = os.path.join(scratch, "data.csv")
    sinks.write_single_csv(df, target)
    got = read_csv(target)
    assert got[0] == ["s_location_code", "pickup_location_code", "counted"]
    assert sorted(got[1:]) == sorted([['a "quoted", name', " padded ", "3"], ["", "", "0"], ["line\nbreak", "x", "1"]])
    sinks.write_single_csv(df.limit(1).where("counted = 3"), target)
    assert len(read_csv(target)) == 2
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["data.csv"]


def test_weekly_exports_write_one_file_per_week(spark, small_dir, scratch):
    written = exports.export_weekly_backfill(spark, small_dir, scratch)
    series = exports.weekly_exports_backfill(spark, small_dir)
    weeks = {exports.week_file_name(r.iso_year, r.iso_week) for r in series.select("iso_year", "iso_week").distinct().collect()}
    assert {os.path.basename(p) for p in written} == weeks
    total = sum(len(read_csv(p)) - 1 for p in written)
    assert total == series.count()


def test_last_week_export_file_name(spark, small_dir, scratch):
    path = exports.export_last_week(spark, small_dir, scratch, run_date="2019-10-22")
    assert os.path.basename(path) == "2019-w43-filled_holds.csv"


def test_feed_parsing_edge_lines(spark, scratch):
    # Feed lines made up for the test, one per awkward case.
    feed = [
        (1, "cen\tCentral Library\t997"),
        (2, "cen\tCentral Library (old)\t997"),
        (3, "zz9"),
        (4, ""),
        (5, "ol1\tOnline Pickup\t902\textra"),
        (6, "  ww2 \tWestwind Kiosk \t903"),
        (7, "cen3\tCentral Library\r"),
        (8, "\r"),
    ]
    folder = write_tables(spark, scratch + "/in", location_feed=feed)
    got = sorted(tuple(r) for r in locations.refresh_locations(spark, folder).collect())
    assert got == sorted(
        [("cen", "Central Library"), ("zz9", None), ("ol1", "Online Pickup"), ("  ww2 ", "Westwind Kiosk "),
         ("cen3", "Central Library")]
    )
    feed_df = spark.read.parquet(os.path.join(folder, "location_feed.parquet"))
    lookup_path = os.path.join(scratch, "locations")
    rejects_path = os.path.join(scratch, "rejects")
    assert locations.reload_lookup(feed_df, lookup_path, rejects_path) == 5
    assert [r.line_no for r in spark.read.parquet(rejects_path).collect()] == [2]
    assert locations.reload_lookup(feed_df, lookup_path, rejects_path) == 5
    assert spark.read.parquet(lookup_path).count() == 5


def test_feed_file_reads_in_order_with_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "locations.tsv")
    # A made-up export with a repeated code, a blank line, a code-only line and CRLF endings.
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("cen\tCentral Library\t1\r\nwes\tWesside\t2\r\n\r\nzz9\r\nwes\tWesside Library\t3\r\n")
    feed = locations.read_feed_file(spark, path)
    assert [r.line_no for r in feed.collect()] == [1, 2, 3, 4, 5]
    got = sorted(tuple(r) for r in locations.lookup_from_feed(feed).collect())
    assert got == [("cen", "Central Library"), ("wes", "Wesside"), ("zz9", None)]
    assert [r.line_no for r in locations.rejected_lines(feed).collect()] == [5]
