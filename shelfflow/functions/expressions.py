"""Column expressions used across the capture job and the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation, and none depends on the session time zone:
instants are turned into wall-clock values with explicit zone arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfflow.schemas import HOLD_FIELDS, READY_STATUSES

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp to UTC epoch seconds, rounded half up (…x.5 s goes up)."""
    return floor_div(F.unix_micros(_col(ts)) + F.lit(MICROS_PER_SECOND // 2), MICROS_PER_SECOND)


def local_hold_id(placed_epoch: Column | str, hold_id: Column | str) -> Column:
    """Digits of the placed epoch followed by the digits of the hold id, as a long.

    The composite survives a reset of hold ids.  A value that no longer fits
    in a long raises under ANSI casting instead of wrapping around.
    """
    return F.concat(_col(placed_epoch).cast("string"), _col(hold_id).cast("string")).cast("long")


def flag_to_int(c: Column | str) -> Column:
    """Boolean flag stored as 0/1; null stays null."""
    return _col(c).cast("int")


def _render(name: str, dtype) -> Column:
    c = F.col(name)
    type_name = dtype.typeName()
    if type_name == "timestamp":
        return F.unix_micros(c).cast("string")
    if type_name == "boolean":
        return c.cast("int").cast("string")
    if type_name == "string":
        return c
    return c.cast("string")


def row_fingerprint(fields=HOLD_FIELDS) -> Column:
    """MD5 of a length-prefixed encoding of the hold content columns.

    Each value is rendered as text (timestamps as epoch microseconds, flags as
    0/1), written as ``<characters>:<text>``, a null as ``~``, and the parts are
    joined with ``|``.  The length prefix keeps null, the empty string, ``~``
    and embedded separators apart, so equal digests mean equal contents.
    """
    parts = []
    for name, dtype in fields:
        text = _render(name, dtype)
        parts.append(F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.md5(F.concat_ws("|", *parts))


def row_digest(columns: list[str]) -> Column:
    """A long that is equal for rows equal in all ``columns``, to tell copies apart within a small group.

    Each value is hashed with a mark for null, so a null and a value never change places unnoticed.
    """
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def is_ready(status: Column | str = "status") -> Column:
    """Status is exactly one of the ready-for-pickup letters (null is not ready)."""
    return F.coalesce(_col(status).isin(*READY_STATUSES), F.lit(False))


def record_label(type_code: Column | str, record_num: Column | str) -> Column:
    """Type letter, record number and a trailing ``a`` (``i1000042a``); null if a part is."""
    return F.concat(_col(type_code), _col(record_num).cast("string"), F.lit("a"))


def utc_wallclock(ts: Column | str) -> Column:
    """An instant as its UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def epoch_wallclock(epoch: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds as the wall-clock ``timestamp_ntz`` of zone ``tz``."""
    utc = F.timestamp_add("SECOND", _col(epoch), _epoch_ntz())
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_datetime(epoch: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds as local ``YYYY-MM-DD HH:MM:SS`` text in zone ``tz``."""
    return F.date_format(epoch_wallclock(epoch, tz), "yyyy-MM-dd HH:mm:ss")


def epoch_local_date(epoch: Column | str, tz: str = "UTC") -> Column:
    return F.to_date(epoch_wallclock(epoch, tz))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(ts))


def days_from_placed(modified_epoch: Column | str, placed_epoch: Column | str) -> Column:
    """Whole days between two epochs, truncated toward zero."""
    diff = _col(modified_epoch) - _col(placed_epoch)
    whole = F.abs(diff) - F.pmod(F.abs(diff), F.lit(SECONDS_PER_DAY))
    return (F.signum(diff).cast("long") * (whole / F.lit(SECONDS_PER_DAY)).cast("long")).cast("long")


def monday_week_number(d: Column | str) -> Column:
    """Monday-based week of the year (0-53): week 1 starts on the year's first Monday."""
    d = _col(d)
    weekday_from_monday = F.weekday(d)
    return floor_div(F.dayofyear(d) + F.lit(6) - weekday_from_monday, 7).cast("int")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def iso_year(d: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in fractional hours, microseconds included."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))
