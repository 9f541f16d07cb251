"""Scalar expressions: rounding, composite ids, labels, local times, week numbers, fingerprints."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from shelfflow.functions import expressions as X
from shelfflow.plans.reports import last_week_parameters
from shelfflow.schemas import HOLD_FIELDS, HOLD_SNAPSHOTS
from tests.builders import ts


def one(spark, col, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col.alias("r")).first()["r"]


def test_epoch_seconds_round_half_up(spark):
    df = spark.createDataFrame(
        [(ts(1539691200.499999),), (ts(1539691200.6),), (ts(1539691200.5),), (None,)], "t timestamp"
    )
    got = [r[0] for r in df.select(X.epoch_seconds("t")).collect()]
    assert got == [1539691200, 1539691201, 1539691201, None]


def test_local_hold_id_and_overflow(spark):
    ok = spark.createDataFrame([(1539691200, 999999999)], "p long, i long")
    assert ok.select(X.local_hold_id("p", "i")).first()[0] == 1539691200999999999
    too_long = spark.createDataFrame([(1539691200, 1000000000)], "p long, i long")
    with pytest.raises(Exception):
        too_long.select(X.local_hold_id("p", "i")).collect()


def test_record_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("i", 1000042), ("i", None), (None, 5)], "t string, n long")
    assert [r[0] for r in df.select(X.record_label("t", "n")).collect()] == ["i1000042a", None, None]


def test_local_datetime_in_a_repeated_hour(spark):
    df = spark.createDataFrame([(1541309400,), (1541313000,), (None,)], "e long")
    got = [r[0] for r in df.select(X.local_datetime("e", "America/New_York")).collect()]
    assert got == ["2018-11-04 01:30:00", "2018-11-04 01:30:00", None]


def test_local_datetime_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(1539691200,)], "e long")
        assert df.select(X.local_datetime("e", "UTC")).first()[0] == "2018-10-16 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "diff, days", [(-43200, 0), (86399, 0), (90000, 1), (-90000, -1), (31449600, 364)]
)
def test_days_from_placed_truncates_toward_zero(spark, diff, days):
    df = spark.createDataFrame([(1_000_000_000 + diff, 1_000_000_000)], "m long, p long")
    assert df.select(X.days_from_placed("m", "p")).first()[0] == days


def test_monday_week_number_matches_strftime_for_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2037-12-31')) AS d")
    got = {r.d: r.w for r in days.select("d", X.monday_week_number("d").alias("w")).collect()}
    assert len(got) > 13000
    assert all(int(d.strftime("%W")) == w for d, w in got.items())


def test_iso_week_and_year(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2021, 1, 3),)], "d date")
    got = [(r[0], r[1]) for r in df.select(X.iso_year("d"), X.iso_week("d")).collect()]
    assert got == [(2019, 1), (2020, 53)]


@pytest.mark.parametrize(
    "run, week, label",
    [("2018-10-22", 42, "2018-w42"), ("2018-10-23", 43, "2018-w43"), ("2019-01-07", 1, "2018-w01"),
     ("2019-10-22", 43, "2019-w43")],
)
def test_last_week_parameters(run, week, label):
    assert last_week_parameters(run) == (week, label)


def _python_fingerprint(row: dict) -> str:
    parts = []
    for name, dtype in HOLD_FIELDS:
        v = row[name]
        if v is None:
            parts.append("~")
            continue
        if dtype.typeName() == "timestamp":
            text = str((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
        elif dtype.typeName() == "boolean":
            text = "1" if v else "0"
        else:
            text = str(v)
        parts.append(f"{len(text)}:{text}")
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()


def test_fingerprint_laws(spark):
    base = dict(
        poll_id=1, polled_gmt=ts(1539691200), landed_gmt=ts(1539691260), id=7, patron_record_id=8,
        record_id=9, placed_gmt=ts(1539000000.25), expires_gmt=None, is_frozen=False, delay_days=0,
        status="i", is_ir=False, pickup_location_code="cen", is_ill=None, note=None,
        ir_pickup_location_code=None, ir_print_name=None, is_ir_converted_request=False,
        patron_records_display_order=1, records_display_order=2,
    )
    # Notes made up for the test: null, empty, a tilde, case and spacing variants, and separators.
    variants = [None, "", "~", "Note", "note", " note", "note ", "ñoté\tline\nnext", "a|1:b", "a|1", "é"]
    rows = []
    for i, note in enumerate(variants):
        r = dict(base, note=note, poll_id=100 + i)
        rows.append(r)
    rows.append(dict(base, poll_id=999, landed_gmt=ts(1600000000)))  # same content, other poll
    df = spark.createDataFrame([tuple(r[c] for c in HOLD_SNAPSHOTS.fieldNames()) for r in rows], HOLD_SNAPSHOTS)
    got = {r.poll_id: r.h for r in df.select("poll_id", X.row_fingerprint().alias("h")).collect()}
    want = {r["poll_id"]: _python_fingerprint(r) for r in rows}
    assert got == want
    assert len({got[100 + i] for i in range(len(variants))}) == len(variants)
    assert got[999] == got[100]
