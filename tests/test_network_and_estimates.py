"""Graph jobs against brute force, and estimates within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfflow.operators.graph import connected_components, pagerank
from shelfflow.plans import estimates, shelf


def test_components_match_breadth_first_search(spark):
    # A made-up network: two chains, a self link and a lone pair.
    links = [("b", "a"), ("c", "b"), ("x", "y"), ("q", "q"), ("m", "n"), ("n", "o"), ("p", "o")]
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    adj = defaultdict(set)
    for s, d in links:
        adj[s].add(d)
        adj[d].add(s)
    want = {}
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        want[start] = min(seen)
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    # A made-up weighted network with a dangling node (d) and a self link.
    links = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 5), ("b", "b", 1)]
    edges = spark.createDataFrame(links, "src string, dst string, weight long")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    nodes = sorted({s for s, _, _ in links} | {d for _, d, _ in links})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in links:
        w[ix[s], ix[d]] += x
    out = w.sum(axis=1)
    p = w / np.where(out > 0, out, 1)[:, None]
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-12)
    assert all(abs(got[v] - r[ix[v]]) < 1e-10 for v in nodes)


def test_distinct_patron_estimates_within_bounds(spark, small_dir):
    est = estimates.approx_patrons_per_location_week(spark, small_dir)
    ready = shelf.ready_sightings(spark, small_dir, ("pickup_location_code", "polled_gmt", "patron_record_id"))
    from shelfflow.functions.expressions import iso_week, iso_year, utc_date

    day = utc_date("polled_gmt")
    exact = ready.groupBy(
        "pickup_location_code", iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week")
    ).agg(F.countDistinct("patron_record_id").alias("exact"))
    joined = est.join(exact, ["pickup_location_code", "iso_year", "iso_week"], "full").collect()
    assert joined
    for r in joined:
        assert r.patrons is not None and r.exact is not None
        allowed = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.patrons - r.exact) <= allowed


def test_dwell_quantiles_within_rank_error(spark, small_dir):
    est = {r.pickup_location_code: r for r in estimates.approx_dwell_quantiles(spark, small_dir).collect()}
    values = defaultdict(list)
    for r in shelf.dwell_time_per_hold(spark, small_dir).collect():
        values[r.pickup_location_code].append(r.dwell_hours)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[code].holds == n
        for q, got in [(0.5, est[code].p50_hours), (0.9, est[code].p90_hours)]:
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got <= vs[hi - 1]


def test_heavy_records_are_exactly_the_hot_ones(spark, small_dir):
    snaps = spark.read.parquet(f"{small_dir}/hold_snapshots.parquet")
    n = snaps.count()
    counts = {r.record_id: r["count"] for r in snaps.groupBy("record_id").count().collect()}
    got = {r.record_id: r.est_rows for r in estimates.approx_heavy_records(spark, small_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[k] >= 0.0005 * n and abs(counts[k] - v) <= 0.0005 * n for k, v in got.items())
