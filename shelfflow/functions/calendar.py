"""Calendar arithmetic for report parameters (run dates, week bounds).

These compute a handful of constants on the driver from the parameters of a
report; the constants then become literal filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo


def last_monday_before(run_date: dt.date) -> dt.date:
    """The latest Monday strictly before ``run_date``."""
    back = (run_date.weekday() - 0) % 7 or 7
    return run_date - dt.timedelta(days=back)


def iso_week_of(day: dt.date) -> int:
    return day.isocalendar()[1]


def weekly_label(monday: dt.date) -> str:
    """``<calendar year>-w<two-digit ISO week>`` of a Monday, as the weekly export names files."""
    return f"{monday.year}-w{iso_week_of(monday):02d}"


def iso_week_label(iso_year: int, iso_week: int) -> str:
    return f"{iso_year}-w{iso_week:02d}"


def local_midnight_epoch(day: dt.date, tz: str) -> int:
    """Epoch seconds of local midnight starting ``day`` in zone ``tz``."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))
    return int(local.timestamp())


def iso_week_bounds(iso_year: int, iso_week: int, tz: str = "UTC") -> tuple[int, int]:
    """Half-open epoch range from the local Monday midnight starting an ISO week to seven days later."""
    monday = dt.date.fromisocalendar(iso_year, iso_week, 1)
    return local_midnight_epoch(monday, tz), local_midnight_epoch(monday + dt.timedelta(days=7), tz)


def parse_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
