"""Jobs that rewrite a stored history, on made-up polls and on the landed tables."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from shelfflow.operators.capture import capture_landed
from shelfflow.plans import jobs, reports, upkeep
from shelfflow.schemas import HISTORY, HOLD_SNAPSHOTS, ITEM_STATES, RECORD_METADATA, STATISTIC_GROUPS
from shelfflow.sources import versioned
from shelfflow.sources.landing import land_exports
from shelfflow.sources.tables import Landing
from tests.builders import E1, E2, E3, history_row, hold_row, ts, write_tables

SHOWN = ["hold_id", "s_location_code", "pickup_location_code", "modified_epoch"]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def exported(hold: tuple) -> tuple:
    """An exported row from a landed one, which has two more columns."""
    return (hold[0], *hold[3:])


@pytest.fixture()
def source_dir(spark, scratch):
    """Three exports, the last broken off.  Hold 11's patron has no header in the first, and item 100 moves."""
    holds = [(1, E1, 11), (1, E1, 12), (2, E2, 11), (2, E2, 12), (3, E3, 11), (3, E3, 13)]
    records = [(p, 100, "i", 7) for p in (1, 2, 3)] + [(2, 9001, "p", 8), (3, 9001, "p", 8), (1, 9002, "p", 9)]
    landed = [hold_row(p, at, i, 100, "x", patron=9001 if i != 12 else 9002, note=f"for {i}") for p, at, i in holds]
    return write_tables(
        spark,
        os.path.join(scratch, "sources"),
        hold_history=[history_row(1, "aaa", "x", E1, E1, 1)],
        source_polls=[(1, ts(E1), ts(E1 + 5)), (2, ts(E2), ts(E2 + 5)), (3, ts(E3), None)],
        source_holds=[exported(h) for h in landed + landed[:1]],
        source_records=records,
        source_items=[(1, 100, "shelf", 1, 1), (2, 100, "shelf", 1, 2), (2, 100, "shelf", 1, 2)],
        source_groups=[(p, g, c, c) for p in (1, 2) for g, c in ((1, "aaa"), (2, "bbb"))],
    )


def test_tables_join_within_each_poll(spark, source_dir, scratch):
    landing, history = os.path.join(scratch, "landing"), os.path.join(scratch, "history")
    assert land_exports(spark, source_dir, landing) == [1, 2]
    assert land_exports(spark, source_dir, landing) == []
    seed = Landing(spark, source_dir).hold_history
    assert jobs.capture_polls(spark, landing, history, seed=seed) == 2
    # Hold 11 comes from the second poll, the first one that has its patron.
    want = [(1, "aaa", "x", E1), (11, "bbb", "x", E2), (12, "aaa", "x", E1)]
    assert rows(versioned.read_version(spark, history, HISTORY), *SHOWN) == want
    assert jobs.capture_polls(spark, landing, history) == 0

    apart = os.path.join(scratch, "apart")
    assert [jobs.capture_polls(spark, landing, apart, poll, seed) for poll in (1, 2, 1)] == [1, 1, 0]
    assert rows(versioned.read_version(spark, apart, HISTORY), *SHOWN) == want
    assert rows(upkeep.capture_from_source(spark, source_dir), *SHOWN) == want


def test_deleted_patrons_leave_no_trace(spark, source_dir, scratch):
    history = upkeep.captured_sources(spark, source_dir, scratch)
    before = versioned.read_version(spark, history, HISTORY)
    patrons = upkeep.deleted_patrons(spark, os.path.join(scratch, "landing"))
    assert rows(patrons, "patron_record_id") == [(9002,)]
    counted = rows(before, *SHOWN, "hash_row")
    assert upkeep.forget_patrons(spark, history, patrons) == []
    after = versioned.read_version(spark, history, HISTORY)
    assert rows(after, *SHOWN, "hash_row") == counted
    assert rows(after.where("hold_id > 1"), "hold_id", "patron_record_id", "patron_record_num", "note") == [
        (11, 9001, 8, "for 11"), (12, None, None, None),
    ]
    assert jobs.capture_polls(spark, os.path.join(scratch, "landing"), history) == 0
    files = [os.path.join(d, f) for d, _, names in os.walk(history) for f in names if f.endswith(".parquet")]
    notes = {r["note"] for f in files for r in spark.read.parquet(f).collect() if "note" in r}
    assert "for 11" in notes and "for 12" not in notes


def streamed_tables(spark):
    """A poll that started first but landed last, and an item that moved between the two polls."""
    late, early = hold_row(1, E1, 11, 100, "x", landed=E3), hold_row(2, E2, 11, 100, "x")
    return {
        "snapshots": spark.createDataFrame([late, early, late], HOLD_SNAPSHOTS),
        "records": spark.createDataFrame([(100, "i", 7), (9001, "p", 8)], RECORD_METADATA),
        "item_states": spark.createDataFrame([(100, ts(E1 - 9), "s", 1, 1), (100, ts(E2 - 9), "t", 1, 2)], ITEM_STATES),
        "groups": spark.createDataFrame([(1, "aaa", "A"), (2, "bbb", "B")], STATISTIC_GROUPS),
    }


def test_late_polls_correct_stamps(spark, scratch):
    tables, history = streamed_tables(spark), os.path.join(scratch, "history")
    legacy = spark.createDataFrame([history_row(1, "aaa", "x", E1, E1, 1)], HISTORY)
    on_time = tables["snapshots"].where("poll_id = 2")
    jobs.capture_into(spark, on_time, *[tables[k] for k in ("records", "item_states", "groups")], history, legacy)
    reader = versioned.read_version(spark, history, HISTORY)
    assert rows(reader, *SHOWN) == [(1, "aaa", "x", E1), (11, "bbb", "x", E2)]
    found = upkeep.maintain_history(spark, history, **tables, adopted=legacy)
    assert rows(found, *[c for c in upkeep.CORRECTIONS if c != "hash_row"]) == [(11, E2, E1, "s", "aaa")]
    # A reader that began before still has its version.
    assert rows(reader, *SHOWN) == [(1, "aaa", "x", E1), (11, "bbb", "x", E2)]
    now = versioned.read_version(spark, history, HISTORY)
    assert rows(now, *SHOWN) == [(1, "aaa", "x", E1), (11, "aaa", "x", E1)] and len(now.inputFiles()) == 1
    assert upkeep.maintain_history(spark, history, **tables, adopted=legacy).count() == 0
    assert jobs.capture_into(spark, tables["snapshots"], *[tables[k] for k in ("records", "item_states", "groups")], history) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_maintained_history_equals_a_capture_in_poll_order(spark, data_root, scratch, folder):
    t, history = Landing(spark, os.path.join(data_root, folder)), os.path.join(scratch, "history")
    others = (t.record_metadata, t.item_states, t.statistic_groups)
    # Polls that landed within half an hour first, the late ones after them.
    late = F.col("landed_gmt") > F.col("polled_gmt") + F.expr("INTERVAL 30 MINUTES")
    jobs.capture_into(spark, t.hold_snapshots.where(~late), *others, history, t.hold_history)
    jobs.capture_into(spark, t.hold_snapshots.where(late), *others, history)
    before = versioned.read_version(spark, history, HISTORY).select("hash_row", "modified_epoch")
    stamps = {r["hash_row"]: r["modified_epoch"] for r in before.collect()}
    found = upkeep.maintain_history(spark, history, t.hold_snapshots, *others, adopted=t.hold_history).collect()
    want = capture_landed(t.hold_history, t.hold_snapshots, *others)
    assert rows(versioned.read_version(spark, history, HISTORY), *HISTORY.fieldNames()) == rows(want, *HISTORY.fieldNames())
    changed = {r["hash_row"]: r["modified_epoch"] for r in want.collect() if stamps[r["hash_row"]] != r["modified_epoch"]}
    assert {r["hash_row"]: r["true_epoch"] for r in found} == changed
    assert all(r["true_epoch"] < r["stored_epoch"] == stamps[r["hash_row"]] for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adopted_history_stores_no_content_twice(spark, data_root, scratch, folder):
    t, path = Landing(spark, os.path.join(data_root, folder)), os.path.join(scratch, "adopted")
    tables = (t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups)
    added = upkeep.adopt_history(spark, t.hold_history, *tables, path)
    content = lambda r: (r["hold_id"], *[r[c] for c in upkeep.COMPARED_FIELDS])
    legacy = {content(r) for r in t.hold_history.collect()}
    every = capture_landed(t.hold_history, *tables)
    new = every.join(t.hold_history, "hash_row", "left_anti").collect()
    kept = {r["hash_row"] for r in new if content(r) not in legacy}
    stored = versioned.read_version(spark, path, HISTORY)
    assert {r["hash_row"] for r in stored.join(t.hold_history, "hash_row", "left_anti").collect()} == kept
    assert added == len(kept) and stored.count() == len(kept) + t.hold_history.count()
    # Neither a second run nor a later capture adds the left-out versions.
    assert upkeep.adopt_history(spark, t.hold_history, *tables, path) == 0
    assert jobs.capture_into(spark, *tables, path) == 0


def test_published_history_has_salted_hashes(spark, small_dir, scratch):
    history = reports.captured_history(spark, small_dir)
    path = os.path.join(scratch, "published")
    upkeep.publish_table(history, "one", path)
    upkeep.publish_table(history, "two", path)
    digest = lambda n: n if n is None else hashlib.sha256(f"two:{n}".encode()).hexdigest()
    published = versioned.read_version(spark, path, upkeep.published_rows(history, "two").schema)
    want = [tuple(map(digest, r)) for r in history.select("hold_id", "record_id", "patron_record_id").collect()]
    assert rows(published, "hold_hash", "record_hash", "patron_hash") == sorted(want, key=repr)
    assert not {"note", "hash_row", "local_hold_id", "record_num"} & set(published.columns)


SALTED_RUN = """
import sys
from shelfflow.plans import upkeep
from shelfflow.schemas import HISTORY
from tests.builders import history_row
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
    .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.dir", sys.argv[1]).getOrCreate())
rows = upkeep.published_rows(spark.createDataFrame([history_row(1, "a", "b", 1, 2, 3)], HISTORY), "ha" + "lite")
assert rows.count() == 1
rows.write.parquet(sys.argv[1] + "/../rows")
print(rows._jdf.queryExecution().toString())
"""


def test_salt_stands_in_no_plan_or_event_log(scratch):
    logs = os.path.join(scratch, "events")
    os.makedirs(logs)
    done = subprocess.run([sys.executable, "-c", SALTED_RUN, logs], capture_output=True, text=True, check=True)
    written = "".join(open(os.path.join(logs, name)).read() for name in os.listdir(logs))
    assert "sha2" in done.stdout and "sha2" in written
    assert "halite" not in done.stdout + written
