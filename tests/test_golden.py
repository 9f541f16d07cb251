"""Hand-checkable cases: capture of one hold over five polls, and the flow reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfflow.plans import capture, history, jobs, polls, reports
from tests.builders import E0, E1, E2, E3, E4, E5, history_row, hold_row, ts, write_tables

ITEM = (ord("i") << 32) + 1000001
BIB = (ord("b") << 32) + 2000001
PATRON = 9001
GROUP_X, GROUP_Y, GROUP_UNKNOWN = 1, 2, 77


@pytest.fixture(scope="module")
def capture_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("capture"))
    snaps = [
        hold_row(1, E0, 1, ITEM, "A"),
        hold_row(2, E1, 1, ITEM, "A"),  # the item moved between polls; the hold did not change
        hold_row(3, E2, 1, ITEM, "B"),
        hold_row(4, E3, 1, ITEM, "A"),  # reverted to an earlier content
        hold_row(4, E3, 1, ITEM, "A"),  # landed twice
        hold_row(1, E0, 2, ITEM, "A", status="t"),
        hold_row(1, E0, 3, ITEM, "A", status=None),
        hold_row(1, E0, 4, 424242, "A"),  # no record header
        hold_row(1, E0, 5, ITEM, "A", patron=31337),  # no patron header
        hold_row(1, E0, 6, BIB, "C"),
        hold_row(1, E0, 7, ITEM + 1, "C"),
    ]
    records = [(ITEM, "i", 1000001), (ITEM + 1, "i", 1000002), (BIB, "b", 2000001), (PATRON, "p", 5)]
    item_states = [
        (ITEM, ts(E0 - 100), "shelf1", 1, GROUP_X),
        (ITEM, ts(E0 + 100), "shelf2", 1, GROUP_Y),
        (ITEM, ts(E0 + 100), "shelf2", 1, GROUP_Y),
        (BIB, ts(E0 - 100), "shelfb", 1, GROUP_X),
        (ITEM + 1, ts(E0 - 100), None, None, GROUP_UNKNOWN),
    ]
    groups = [(GROUP_X, "X", "group x"), (GROUP_Y, "Y", "group y")]
    polls = [(p, ts(e), ts(e + 30), "complete", None) for p, e in enumerate([E0, E1, E2, E3, E4], start=1)]
    return write_tables(
        spark, folder, hold_snapshots=snaps, record_metadata=records, item_states=item_states,
        statistic_groups=groups, poll_runs=polls,
    )


def test_capture_keeps_first_seen_versions(spark, capture_dir):
    h = capture.capture_history(spark, capture_dir)
    got = sorted(
        (r.hold_id, r.s_location_code, r.pickup_location_code, r.modified_epoch, r.item_location_code)
        for r in h.collect()
    )
    assert got == [
        (1, "X", "A", E0, "shelf1"),
        (1, "Y", "B", E2, "shelf2"),
        (6, None, "C", E0, None),
        (7, None, "C", E0, None),
    ]
    assert h.where(F.col("is_deleted") != 0).count() == 0


def test_reverted_hold_keeps_its_middle_version_as_latest(spark, capture_dir):
    rows = reports.latest_version(spark, capture_dir).where("hold_id = 1").collect()
    assert [(r.pickup_location_code, r.modified_epoch) for r in rows] == [("B", E2)]
    reverted = history.reverted_holds(spark, capture_dir).collect()
    assert [(r.hold_id, r.last_seen_pickup, r.latest_pickup) for r in reverted] == [(1, "A", "B")]


def test_departure_is_first_complete_poll_after_last_sighting(spark, capture_dir):
    got = {r.hold_id: (r.is_deleted, r.deleted_epoch) for r in history.mark_deleted(spark, capture_dir).collect()}
    assert got[1] == (1, E4)
    assert got[6] == (1, E1)


def test_ready_snapshot_single_row_cases(spark, capture_dir):
    rows = {r.hold_id: r for r in capture.ready_snapshot(spark, capture_dir).collect()}
    assert set(rows) == {1, 6, 7}
    assert rows[6].item_location_code is None and rows[6].s_location_code is None
    assert rows[7].checkin_statistics_group_code_num == GROUP_UNKNOWN and rows[7].s_location_code is None
    assert capture.ready_snapshot(spark, capture_dir).where("hold_id = 1").count() == 4


def test_capture_job_replay_adds_nothing_and_poll_by_poll_equals_backfill(spark, capture_dir, scratch):
    once = os.path.join(scratch, "once")
    stepwise = os.path.join(scratch, "stepwise")
    assert jobs.capture_landing(spark, capture_dir, once) == 4
    assert jobs.capture_landing(spark, capture_dir, once) == 0
    for poll in [1, 2, 3, 4]:
        jobs.capture_landing(spark, capture_dir, stepwise, poll_id=poll)
    a = sorted(tuple(r) for r in spark.read.parquet(once).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(stepwise).collect())
    assert a == b
    kept = jobs.rebuild_history(spark, capture_dir, once)
    assert kept is not None and os.path.exists(kept)
    assert sorted(tuple(r) for r in spark.read.parquet(once).collect()) == a


@pytest.fixture(scope="module")
def report_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    rows = [
        history_row(1, "A", "B", E0 - 90000, E0, 1),
        history_row(1, "A", "C", E0 - 90000, E2, 2),
        history_row(2, "A", "C", E0 - 86399, E0, 3),
        history_row(3, None, "B", E0 + 1, E0, 4),
        history_row(4, "A", None, E0 - 86400, E1, 5),
        history_row(5, "B", "Z", E0, E4, 6),
        history_row(6, "A2", "C", E0, E5, 7),
        history_row(7, "B", "A", E0, E3, 8),
        history_row(7, "B", "C", E0, E3, 9),
    ]
    locations = [("A", "Main"), ("A2", "Main"), ("B", "North"), ("C", "South")]
    return write_tables(spark, folder, hold_history=rows, locations=locations)


def flows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def expect(*rows):
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_flow_by_code(spark, report_dir):
    assert flows(reports.flow_by_code(spark, report_dir)) == expect(
        ("A", "C", 2), ("A", None, 0), ("A2", "C", 1), ("B", "A", 1), ("B", "C", 1), ("B", "Z", 1), (None, "B", 1)
    )


def test_flow_by_name(spark, report_dir):
    assert flows(reports.flow_by_name(spark, report_dir)) == expect(
        ("Main", "South", 3), ("Main", None, 0), ("North", "Main", 1), ("North", "South", 1),
        ("North", None, 0), (None, "North", 1),
    )


def test_weekly_flow_depends_on_zone(spark, report_dir):
    assert flows(reports.weekly_flow(spark, report_dir, week=42, tz="UTC")) == expect(
        ("Main", "North", 1), ("Main", "South", 2), ("Main", None, 0), (None, "North", 1)
    )
    assert flows(reports.weekly_flow(spark, report_dir, week=42, tz="America/New_York")) == expect(
        ("Main", "South", 3), ("Main", None, 0), (None, "North", 1)
    )


def test_iso_weekly_flow(spark, report_dir):
    assert flows(reports.iso_weekly_flow(spark, report_dir, 2018, 42, "UTC")) == expect(
        ("Main", "North", 1), ("Main", "South", 1), ("Main", None, 0), (None, "North", 1)
    )
    assert flows(reports.iso_weekly_flow(spark, report_dir, 2019, 42, "UTC")) == expect(("North", None, 0))


def test_current_holds_days(spark, report_dir):
    got = sorted((r.hold_id, r.days_from_placed) for r in reports.current_holds(spark, report_dir).collect())
    assert got == [(1, 6), (2, 0), (3, 0), (4, 3), (5, 364), (6, 371), (7, 76), (7, 76)]


def test_flow_sum_law(spark, report_dir):
    total = reports.flow_by_code(spark, report_dir).agg(F.sum("counted")).first()[0]
    with_pickup = reports.latest_version(spark, report_dir).where("pickup_location_code IS NOT NULL").count()
    assert total == with_pickup


def test_quarantine_splits_landed_rows(spark, small_dir, scratch):
    clean, held = jobs.quarantine_snapshots(
        spark, small_dir, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    )
    landed = spark.read.parquet(os.path.join(small_dir, "hold_snapshots.parquet"))
    assert clean + held == landed.distinct().count()
    reasons = {r.reason for r in capture.validate_snapshots(spark, small_dir).collect()} - {"repeat"}
    stored = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert {x for r in stored.select("reasons").collect() for x in r.reasons} == reasons
    assert spark.read.parquet(os.path.join(scratch, "clean")).where("status IS NULL").count() == 0


def test_late_landings_with_a_slow_clock(spark, scratch):
    """The second poll seems to land before it started, and still overtakes the first."""
    rows = [hold_row(1, E1, 11, 100, "x", landed=E1 + 3600), hold_row(2, E1 + 7200, 11, 100, "x", landed=E1 - 3600)]
    folder = write_tables(spark, os.path.join(scratch, "clocks"), hold_snapshots=rows)
    found = polls.late_landings(spark, folder).collect()
    assert [(r["poll_id"], r["lag_hours"], r["overtaken_by"]) for r in found] == [(1, 1.0, 1)]
