"""Landing the source tables per poll round-trips exactly into the landed-row layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfflow.plans import jobs
from shelfflow.schemas import HOLD_COLUMNS, HOLD_SNAPSHOTS, RECORD_METADATA, STATISTIC_GROUPS
from shelfflow.sources.landing import land_poll, read_landed_holds
from shelfflow.sources.tables import read_table
from tests.builders import E1, E2, hold_row, ts


def test_land_two_polls_and_retry(spark, small_dir, scratch):
    snaps = read_table(spark, small_dir, "hold_snapshots")
    polls = [r.poll_id for r in snaps.select("poll_id").distinct().orderBy("poll_id").limit(2).collect()]
    sources = {
        "record_metadata": read_table(spark, small_dir, "record_metadata"),
        "item_record": read_table(spark, small_dir, "item_states"),
        "statistic_group": read_table(spark, small_dir, "statistic_groups"),
    }
    landing = os.path.join(scratch, "landing")
    expected = []
    for poll in polls + polls[-1:]:
        rows = snaps.where(F.col("poll_id") == poll).dropDuplicates()
        first = rows.select("polled_gmt", "landed_gmt").first()
        sources["hold"] = rows.select(*HOLD_COLUMNS)
        land_poll(sources.__getitem__, landing, poll, first.polled_gmt, first.landed_gmt)
        if poll not in [p for p, _ in expected]:
            expected.append((poll, rows))
    got = read_landed_holds(spark, landing)
    want = expected[0][1].unionByName(expected[1][1])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert spark.read.parquet(os.path.join(landing, "record_metadata")).count() == 2 * sources["record_metadata"].count()


def test_landed_polls_end_up_in_a_history(spark, scratch):
    """The item is checked in elsewhere between two polls; each hold keeps the place of its first poll."""
    landing = os.path.join(scratch, "landing")
    records = spark.createDataFrame([(100, "i", 7), (9001, "p", 8)], RECORD_METADATA)
    groups = spark.createDataFrame([(1, "aaa", "A"), (2, "bbb", "B")], STATISTIC_GROUPS)
    items = "record_id long, location_code string, agency_code_num long, checkin_statistics_group_code_num long"
    first, second = hold_row(1, E1, 11, 100, "x"), hold_row(2, E2, 12, 100, "y")
    for poll, at, group, holds in ((1, E1, 1, [first]), (2, E2, 2, [first, second])):
        sources = {
            "hold": spark.createDataFrame(holds, HOLD_SNAPSHOTS),
            "record_metadata": records,
            "item_record": spark.createDataFrame([(100, "shelf", 1, group)], items),
            "statistic_group": groups,
        }
        land_poll(sources.__getitem__, landing, poll, ts(at))
    want = [(11, "aaa", "x", E1), (12, "bbb", "y", E2)]
    columns = ["hold_id", "s_location_code", "pickup_location_code", "modified_epoch"]
    together, apart = os.path.join(scratch, "together"), os.path.join(scratch, "apart")
    assert jobs.capture_polls(spark, landing, together) == 2
    assert [jobs.capture_polls(spark, landing, apart, poll) for poll in (1, 2, 2)] == [1, 1, 0]
    for path in (together, apart):
        assert sorted(map(tuple, spark.read.parquet(path).select(*columns).collect())) == want
