"""Intervals, waiting times, routes and breaks against plain computations of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfflow.plans import deliveries, exports, history, intervals, reports, waiting
from shelfflow.plans.capture import ready_snapshot
from shelfflow.schemas import POLL_RUNS, SOURCE_HOLDS, SOURCE_POLLS
from shelfflow.sources.exports import CSV_OPTIONS
from shelfflow.sources.tables import Landing
from tests.builders import hold_row, ts

SIGHTING = (
    "hold_id long, poll_id long, polled_gmt timestamp, hash_row string, item_location_code string, "
    "s_location_code string, pickup_location_code string"
)


def replayed(sightings, polls, instant):
    """State of each hold at an instant: its latest sighting, unless a complete poll has missed it since."""
    latest = {}
    for s in sorted((s for s in sightings if s[2] <= instant), key=lambda s: (s[2], s[1])):
        latest[s[0]] = s
    gone = lambda s: any(p[3] == "complete" and s[2] < p[1] <= instant for p in polls)
    return sorted((s[0], *s[3:]) for s in latest.values() if not gone(s))


def at(minutes):
    return dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_intervals_equal_a_replay_at_every_instant(spark):
    rng = random.Random(3)
    polls = [(p, at(10 * p), None, "failed" if p % 5 == 3 else "complete", None) for p in range(30)]
    sightings = []
    for hold in range(25):
        for p in range(rng.randrange(20), 30):
            if rng.random() < 0.7:
                state = rng.choice("AB")
                sightings.append((hold, p, at(10 * p), state, rng.choice(["s", "s", None]), "o", f"to {state}"))
    # Two polls at one instant: the greater one counts.
    polls.append((40, at(100), None, "complete", None))
    sightings += [(50, 10, at(100), "A", None, None, "to A"), (50, 40, at(100), "B", None, None, "to B")]
    found = intervals.validity_intervals(spark.createDataFrame(sightings, SIGHTING), spark.createDataFrame(polls, POLL_RUNS)).collect()
    for minutes in range(-5, 320, 5):
        now = at(minutes).replace(tzinfo=None)
        here = [r for r in found if r["valid_from"] <= now and (r["valid_to"] is None or r["valid_to"] > now)]
        shown = sorted((r["hold_id"], *r[3:]) for r in here)
        assert sorted(shown, key=repr) == sorted(replayed(sightings, polls, at(minutes)), key=repr)
    by_hold = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["hold_id"], r["valid_from"])):
        by_hold[r["hold_id"]].append(r)
    for rows in by_hold.values():
        for one, other in zip(rows, rows[1:]):
            assert one["valid_to"] <= other["valid_from"]
            assert one["valid_to"] < other["valid_from"] or one[3:6] != other[3:6]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_intervals_show_the_shelf_of_each_complete_poll(spark, data_root, scratch, folder):
    data_dir, path = os.path.join(data_root, folder), os.path.join(scratch, "intervals")
    intervals.store_intervals(spark, data_dir, path, files=4)
    polls = Landing(spark, data_dir).poll_runs.where("status = 'complete'").orderBy("poll_id").collect()
    seen = defaultdict(set)
    for r in ready_snapshot(spark, data_dir).select("poll_id", "hold_id", "hash_row", "s_location_code").collect():
        seen[r["poll_id"]].add(tuple(r)[1:])
    for poll in polls[:: len(polls) // 6]:
        instant = poll["started_gmt"].replace(tzinfo=dt.timezone.utc)
        shelf = intervals.shelf_at(spark, path, instant).select("hold_id", "hash_row", "s_location_code").collect()
        assert len(shelf) == len(seen[poll["poll_id"]]) and set(map(tuple, shelf)) == seen[poll["poll_id"]]


def plain_estimates(holds, polls):
    """The product-limit estimate, hold by hold."""
    log = sorted((p for p in polls if p[2] is not None), key=lambda p: (p[1], p[0]))
    turn = {p[0]: k for k, p in enumerate(log)}
    seen = defaultdict(dict)
    for h in holds:
        if h["poll_id"] in turn and h["status"] in ("i", "j", "b"):
            seen[h["id"]][turn[h["poll_id"]]] = h
    cases = defaultdict(list)
    for sightings in seen.values():
        first, last = min(sightings), max(sightings)
        if first == 0:
            continue
        expires = sightings[last]["expires_gmt"]
        collected = last + 1 < len(log) and not (expires is not None and expires < log[last][1])
        waited = log[last + 1 if collected else last][1] - log[first][1]
        cases[sightings[first]["pickup_location_code"]].append((math.floor(waited / dt.timedelta(hours=1) + 0.5), collected))
    result = {}
    for code, waits in cases.items():
        share = 1.0
        for hours in sorted({h for h, collected in waits if collected}):
            at_risk = sum(h >= hours for h, _ in waits)
            collected = sum(h == hours and c for h, c in waits)
            share *= 1 - collected / at_risk
            result[code, hours] = (at_risk, collected, pytest.approx(share, abs=1e-12))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waiting_times_equal_a_plain_estimate(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = Landing(spark, data_dir)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in waiting.time_to_pickup(spark, data_dir).collect()}
    assert found == plain_estimates(t.source_holds.collect(), [tuple(p) for p in t.source_polls.collect()])
    assert len(found) > 20


def test_open_cases_stay_at_risk_until_last_seen(spark):
    polls = [(p, ts(3600 * p), ts(3600 * p + 60)) for p in range(5)]
    seen = [(1, 11), (1, 12), (2, 12), (1, 13), (2, 13), (3, 13), (4, 13), (0, 14), (1, 14)]
    holds = [(p, *hold_row(p, 3600 * p, hold, 100, "x")[3:]) for p, hold in seen]
    cases = waiting.waiting_times(spark.createDataFrame(holds, SOURCE_HOLDS), spark.createDataFrame(polls, SOURCE_POLLS))
    # 11 is collected after one hour and 12 after two; 13 still waits after three, and 14 was there from the start.
    assert sorted(map(tuple, cases.collect())) == [("x", 1, True), ("x", 2, True), ("x", 3, False)]
    found = waiting.still_waiting(cases).orderBy("hours").collect()
    assert [tuple(r)[1:4] for r in found] == [(1, 3, 1), (2, 2, 1)]
    assert [r["still_waiting"] for r in found] == pytest.approx([2 / 3, 1 / 3])


@pytest.mark.parametrize("folder,min_items", [("sf0.001", 2), ("odd", 3)])
def test_routes_equal_a_count_of_all_parts(spark, data_root, folder, min_items):
    data_dir = os.path.join(data_root, folder)
    items = defaultdict(set)
    for r in history.item_delivery_paths(spark, data_dir).collect():
        piece, pieces = [], []
        for code in [c for leg in r["legs"] for c in (leg["s_location_code"], leg["pickup_location_code"])]:
            if code is None:
                pieces.append(piece)
                piece = []
            elif not piece or piece[-1] != code:
                piece.append(code)
        for stops in [*pieces, piece]:
            for a, b in combinations(range(len(stops) + 1), 2):
                if b - a >= 3:
                    items[tuple(stops[a:b])].add(r["record_id"])
    want = {route: len(found) for route, found in items.items() if len(found) >= min_items}
    found = deliveries.frequent_delivery_routes(spark, data_dir, min_items).collect()
    assert {tuple(r["route"]): r["items"] for r in found} == want and len(found) == len(want)
    assert len(want) > 0


def test_long_routes_and_repeats_in_one_journey(spark):
    journey = ["a", "b", "c", "a", "b", "c", "d"]
    stops = [(item, place, code) for item in range(3) for place, code in enumerate(journey)] + [(9, 1, "a"), (9, 2, "b"), (9, 4, "c")]
    found = deliveries.frequent_routes(spark.createDataFrame(stops, "record_id long, place int, code string"), 3).collect()
    want = {tuple(journey[a:b]) for a, b in combinations(range(8), 2) if b - a >= 3}
    assert {tuple(r["route"]) for r in found} == want and {r["items"] for r in found} == {3}


def score(series, cuts, cost):
    parts = np.split(np.array(series, float), cuts)
    return sum(p.sum() * math.log(p.sum() / len(p)) for p in parts if p.sum()) - cost * len(cuts)


def test_cuts_equal_a_search_of_all_ways_to_cut():
    rng = np.random.default_rng(6)
    for _ in range(60):
        series = np.concatenate([rng.poisson(rng.choice([0, 2, 15]), rng.integers(1, 5)) for _ in range(3)])
        cost = 2 * math.log(len(series))
        every = [c for k in range(len(series)) for c in combinations(range(1, len(series)), k)]
        top = max(score(series, c, cost) for c in every)
        want = min((c for c in every if score(series, c, cost) > top - 1e-9), key=lambda c: (len(c), c))
        assert deliveries.best_cuts(series, cost) == want


def test_breaks_are_found_and_steady_flows_have_none(spark):
    monday = dt.date(2019, 1, 7)
    week = lambda k: monday + dt.timedelta(weeks=k)
    rows = [("a", None, week(k), 9) for k in range(40)] + [("a", "b", week(k), 20 if k < 25 else 3) for k in range(40)]
    rows += [(None, "b", week(k), 12) for k in range(10, 40)]
    weekly = spark.createDataFrame(rows, "s_location_code string, pickup_location_code string, monday date, counted long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in deliveries.lasting_changes(weekly).collect()}
    assert found == {("a", "b", week(25)): (20.0, 3.0), (None, "b", week(10)): (0.0, 12.0)}
    assert deliveries.lasting_changes(weekly.where("counted > 99")).count() == 0


def test_weekly_breaks_start_on_mondays(spark, small_dir):
    found = deliveries.flow_breaks(spark, small_dir).collect()
    assert all(r["week_start"].weekday() == 0 and r["before"] != r["after"] for r in found)


def test_stored_history_is_exported_in_three_files(spark, data_root, scratch):
    small_dir = os.path.join(data_root, "sf0.01")
    found = exports.export_stored_history(spark, small_dir, scratch, "2018-08-14")
    stored = Landing(spark, small_dir).hold_history
    want = {"code": reports.flow_by_code(spark, small_dir, stored), "name": reports.flow_by_name(spark, small_dir, stored)}
    want["week"] = reports.weekly_flow(spark, small_dir, 33, history=stored)
    files = {"code": "flows-by-code.csv", "name": "flows-by-name.csv", "week": "2018-w33-filled_holds.csv"}
    for report, rows in want.items():
        expected = sorted(map(tuple, rows.collect()), key=repr)
        assert sorted((tuple(r)[1:] for r in found.where(f"report = '{report}'").collect()), key=repr) == expected
        written = spark.read.options(**CSV_OPTIONS).schema(rows.schema).csv(os.path.join(scratch, files[report]))
        assert sorted(map(tuple, written.collect()), key=repr) == expected and expected
