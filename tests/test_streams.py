"""Streams share a history with batch captures and may start from nothing."""

from __future__ import annotations

import os

import pytest

from shelfflow.sources.store import single_writer
from shelfflow.sources.tables import Landing
from shelfflow.streaming import landing as streams
from tests.builders import E0, E1, history_row, hold_row, write_tables


@pytest.fixture()
def landed(spark, scratch):
    return write_tables(
        spark,
        scratch + "/in",
        hold_snapshots=[hold_row(1, E0, 1, 11, "a"), hold_row(2, E1, 1, 11, "b")],
        hold_history=[history_row(5, "x", "y", E0, E0, 7)],
        record_metadata=[(11, "b", 1011), (9001, "p", 2001)],
    )


def lookups(spark, landed):
    t = Landing(spark, landed)
    return t.record_metadata, t.item_states, t.statistic_groups


def test_flow_stream_starts_from_an_empty_history(spark, scratch, landed):
    history, report = os.path.join(scratch, "history"), os.path.join(scratch, "report")
    polls = os.path.join(landed, "hold_snapshots.parquet")
    streams.start_flow_stream(spark, polls, history, report, *lookups(spark, landed), scratch + "/checkpoint").awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [(None, "b", 1)]


def test_stream_keeps_stored_rows_and_respects_the_lock(spark, scratch, landed, monkeypatch):
    history = os.path.join(scratch, "history")
    polls = os.path.join(landed, "hold_snapshots.parquet")
    stored = Landing(spark, landed).hold_history
    start = lambda: streams.start_capture_stream(
        spark, polls, history, *lookups(spark, landed), scratch + "/checkpoint", seed=stored
    ).awaitTermination()
    monkeypatch.setattr(streams, "WRITER_WAIT_SECONDS", 0)
    with single_writer(spark, history), pytest.raises(Exception, match="application .* holds"):
        start()
    assert spark.read.parquet(history).count() == 1
    start()
    assert spark.read.parquet(history).count() == 3
