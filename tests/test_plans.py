"""Plan shape: no Python in the hot path, pushed-down filters, broadcast lookups, partial top-1."""

from __future__ import annotations

import os
import re

import pytest

from shelfflow.plans import capture, intervals, polls, reports, risk, shelf, upkeep
from shelfflow.sources import tables
from shelfflow.streaming.landing import STATE_BUCKETS, seed_flow_state, unseen_versions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_pushes_status_filter_and_runs_without_python(spark, small_dir):
    plan = plan_text(capture.capture_history(spark, small_dir))
    assert "PushedFilters: [In(status" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_broadcasts_lookups_and_limits_before_shuffle(spark, small_dir):
    plan = plan_text(reports.flow_by_name(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_iso_week_filter_reaches_the_history_scan(spark, small_dir):
    plan = plan_text(reports.iso_weekly_flow(spark, small_dir, 2019, 42))
    assert "GreaterThanOrEqual(modified_epoch" in plan and "LessThan(modified_epoch" in plan


def test_occupancy_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(shelf.shelf_occupancy_per_poll(spark, small_dir))
    assert "ReadSchema: struct<poll_id:bigint,id:bigint,status:string,pickup_location_code:string>" in plan


def moved_columns(df, kind: str = "Exchange") -> list[set[str]]:
    """The columns that each exchange of the plan moves."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    found = re.findall(rf"^\(\d+\) {kind}\nInput \[\d+\]: \[(.*)\]$", text, re.MULTILINE)
    assert found
    return [set(re.findall(r"(\w+)#", columns)) for columns in found]


@pytest.fixture()
def large_tables(spark, monkeypatch):
    """Plans as for landed tables of many files, too large to be broadcast."""
    monkeypatch.setattr(tables, "spread", lambda df: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ready_snapshot_moves_no_text_with_each_sighting(spark, small_dir, large_tables):
    assert not [c for c in moved_columns(capture.ready_snapshot(spark, small_dir)) if {"poll_id", "note"} <= c]


def test_audit_moves_no_text_with_each_landed_row(spark, small_dir, large_tables):
    assert not [c for c in moved_columns(polls.poll_completeness_audit(spark, small_dir)) if "note" in c]


def test_validation_moves_landed_rows_once_and_without_text(spark, small_dir, large_tables):
    moved = moved_columns(capture.validate_snapshots(spark, small_dir))
    assert not [c for c in moved if "note" in c]
    assert len([c for c in moved if {"poll_id", "polled_gmt"} <= c]) == 1


def test_validity_intervals_move_sightings_once(spark, small_dir, large_tables):
    moved = moved_columns(intervals.hold_validity_intervals(spark, small_dir))
    assert len([c for c in moved if {"poll_id", "polled_gmt"} <= c]) == 1


def test_late_first_sightings_move_one_row_per_version(spark, small_dir, large_tables):
    t = tables.Landing(spark, small_dir)
    moved = moved_columns(upkeep.late_first_sightings(t.hold_history, t.hold_snapshots))
    assert not [c for c in moved if "poll_id" in c]


def test_no_show_risk_joins_headers_to_holds_not_sightings(spark, small_dir, large_tables):
    moved = moved_columns(risk.no_show_risk(spark, small_dir))
    assert not [c for c in moved if {"record_id", "poll_id"} <= c]


def test_stream_batches_broadcast_no_item_states(spark, small_dir):
    t = tables.Landing(spark, small_dir)
    unseen = unseen_versions(t.hold_snapshots, t.hold_history, t.record_metadata, t.item_states, t.statistic_groups)
    unseen.collect()  # adaptive execution chooses joins by what it has seen
    assert all(c == {"_g_code", "s_location_code"} for c in moved_columns(unseen, "BroadcastExchange"))


@pytest.fixture()
def many_tasks(spark):
    """Shuffles end in as many tasks as for a large history."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_flow_state_has_one_file_in_each_bucket(spark, scratch, many_tasks):
    stored = [(h, f"{h:032x}", h, "aaa", "bbb") for h in range(2000)]
    history = spark.createDataFrame(
        stored, "hold_id long, hash_row string, modified_epoch long, s_location_code string, pickup_location_code string"
    )
    folders = [f"{scratch}/latest", f"{scratch}/partials"]
    seed_flow_state(history, *folders)
    for folder in folders:
        files = [os.path.dirname(f) for f in spark.read.parquet(folder).inputFiles()]
        assert len(files) == len(set(files)) == STATE_BUCKETS


def test_stream_batches_broadcast_neither_history_nor_headers(spark, small_dir):
    t = tables.Landing(spark, small_dir)
    unseen = unseen_versions(t.hold_snapshots, t.hold_history, t.record_metadata, t.item_states, t.statistic_groups)
    broadcast = moved_columns(unseen, "BroadcastExchange")
    assert not [c for c in broadcast if c & {"hash_row", "record_num"}]
