"""Small landed tables built row by row for golden tests.

Every row here is made up for the tests; none comes from a real hold system.
"""

from __future__ import annotations

import datetime as dt
import os

from shelfflow.schemas import TABLES

UTC = dt.timezone.utc

# Poll instants placed on week edges (epoch seconds).
E0, E1, E2, E3, E4, E5 = 1539691200, 1539864000, 1540173600, 1546257600, 1571140800, 1571745600


def ts(epoch: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch, tz=UTC)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each named table (missing ones empty) as ``<folder>/<name>.parquet``."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def hold_row(
    poll_id: int,
    polled: int,
    hold_id: int,
    record_id: int,
    pickup: str | None,
    status: str | None = "i",
    patron: int = 9001,
    placed: float = E0 - 86400 * 10,
    note: str | None = None,
    landed: int | None = None,
) -> tuple:
    return (
        poll_id, ts(polled), ts(landed if landed is not None else polled + 60),
        hold_id, patron, record_id, ts(placed), None, False, 0, status, False, pickup, False, note,
        None, None, False, 0, 0,
    )


def history_row(hold_id: int, origin: str | None, pickup: str | None, placed: int, modified: int, n: int) -> tuple:
    """A stored history version with its own fingerprint ``n``."""
    return (
        hold_id, None, f"{n:032x}", placed, 9001, None, 100 + hold_id, "i", None, None, None, None, None,
        origin, 0, 0, None, "i", 0, pickup, 0, None, None, None, 0, 0, 0, 0, None, modified,
    )
