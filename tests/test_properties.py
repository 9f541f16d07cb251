"""Properties over generated histories: both latest-version forms agree; replays add nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfflow.operators.flows import count_flows
from shelfflow.operators.versions import latest_by_join_back, latest_version
from shelfflow.plans.views import register_views

CODES = st.sampled_from(["A", "B", "C", "a", " A", None])
ROWS = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 4), CODES, CODES), min_size=0, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_rank_and_join_back_agree(spark, rows):
    # Generated versions: (hold, stamp, origin, pickup), with ties, nulls and near-equal codes.
    data = [(h, s, o, p, f"{i:032x}") for i, (h, s, o, p) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "hold_id long, modified_epoch long, s_location_code string, pickup_location_code string, hash_row string"
    )
    a = sorted(r.hash_row for r in latest_version(df).collect())
    b = sorted(r.hash_row for r in latest_by_join_back(df).collect())
    assert a == b
    total = count_flows(latest_version(df)).groupBy().sum("counted").first()[0] or 0
    assert total == sum(1 for r in latest_version(df).collect() if r.pickup_location_code is not None)


def test_named_views_answer_sql(spark, small_dir):
    names = register_views(spark, small_dir)
    assert {"hold_snapshots", "captured_history", "latest_versions", "on_holdshelf"} <= set(names)
    n = spark.sql("SELECT count(*) FROM on_holdshelf").first()[0]
    assert n == spark.sql("SELECT count(*) FROM latest_versions").first()[0]
