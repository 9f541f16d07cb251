"""The occupancy forecast against a brute-force pandas computation of the same rule."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from shelfflow.plans.forecast import shelf_occupancy_forecast
from tests.builders import hold_row, ts, write_tables


def test_forecast_matches_brute_force(spark, small_dir):
    snaps = pd.read_parquet(f"{small_dir}/hold_snapshots.parquet")
    runs = pd.read_parquet(f"{small_dir}/poll_runs.parquet")
    complete = runs[runs.status == "complete"].copy()
    complete["day"] = complete.started_gmt.dt.tz_convert("UTC").dt.date
    polls_per_day = complete.groupby("day").size()
    last = max(polls_per_day.index)
    basis = list(polls_per_day.index)
    ready = snaps[snaps.status.isin(["i", "j", "b"]) & snaps.poll_id.isin(complete.poll_id)].copy()
    ready["day"] = ready.polled_gmt.dt.tz_convert("UTC").dt.date
    ready["pickup"] = ready.pickup_location_code.fillna("\0null")
    per_poll = ready.drop_duplicates(["poll_id", "id"]).groupby(["poll_id", "day", "pickup"]).id.nunique()
    daily = per_poll.groupby(["day", "pickup"]).sum()
    want = {}
    for pickup in {p for (d, p) in daily.index if d in basis}:
        for ahead in range(1, 8):
            day = last + dt.timedelta(days=ahead)
            same = [d for d in basis if d.weekday() == day.weekday()] or basis
            want[(pickup, day)] = sum(daily.get((d, pickup), 0) / polls_per_day[d] for d in same) / len(same)
    got = {
        ("\0null" if r.pickup_location_code is None else r.pickup_location_code, r.day): r.forecast_holds
        for r in shelf_occupancy_forecast(spark, small_dir).collect()
    }
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_every_shelf_has_seven_days(spark, scratch):
    # Made-up polls on Monday 1 and Tuesday 2 July 2019; shelf "b" has a hold on Monday only.
    monday = 1561939200
    polls = [(1, monday), (2, monday + 86400)]
    folder = write_tables(
        spark,
        scratch + "/in",
        poll_runs=[(n, ts(t), ts(t), "complete", None) for n, t in polls],
        hold_snapshots=[hold_row(1, monday, 1, 11, "a"), hold_row(1, monday, 2, 12, "b"), hold_row(2, monday + 86400, 1, 11, "a")],
    )
    got = {(r.pickup_location_code, r.day.isoformat()): r.forecast_holds for r in shelf_occupancy_forecast(spark, folder).collect()}
    assert len(got) == 14
    assert got["b", "2019-07-08"] == 1.0 and got["b", "2019-07-09"] == 0.0 and got["b", "2019-07-03"] == 0.5
