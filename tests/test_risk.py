"""No-show risk against a brute-force pandas computation of the same rule."""

from __future__ import annotations

import pandas as pd

from shelfflow.plans.risk import LOCATION_PRIOR, PATRON_PRIOR, no_show_risk


def test_risk_matches_brute_force(spark, small_dir):
    snaps = pd.read_parquet(f"{small_dir}/hold_snapshots.parquet")
    meta = set(pd.read_parquet(f"{small_dir}/record_metadata.parquet").id)
    runs = pd.read_parquet(f"{small_dir}/poll_runs.parquet")
    starts = sorted(runs[runs.status == "complete"].started_gmt)
    ready = snaps[snaps.status.isin(["i", "j", "b"]) & snaps.record_id.isin(meta) & snaps.patron_record_id.isin(meta)]
    last = ready.sort_values(["id", "polled_gmt", "poll_id"]).groupby("id").tail(1)
    first = ready.groupby("id").polled_gmt.min()
    holds = []
    for r in last.itertuples():
        left = min((s for s in starts if s > r.polled_gmt), default=None)
        no_show = int(pd.notna(r.expires_gmt) and r.polled_gmt >= r.expires_gmt)
        holds.append((r.id, r.patron_record_id, r.pickup_location_code, first[r.id], left, no_show))
    want = {}
    for hold, patron, pickup, ready_at, _, _ in holds:
        before = [h for h in holds if h[4] is not None and h[4] < ready_at]
        here = [h[5] for h in before if h[2] == pickup]
        own = [h[5] for h in before if h[1] == patron]
        overall = sum(h[5] for h in before) / max(len(before), 1)
        location = (sum(here) + LOCATION_PRIOR * overall) / (len(here) + LOCATION_PRIOR)
        want[hold] = (sum(own) + PATRON_PRIOR * location) / (len(own) + PATRON_PRIOR)
    got = {r.hold_id: r.risk for r in no_show_risk(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert all(0.0 <= v <= 1.0 for v in got.values())
