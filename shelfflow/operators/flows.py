"""Origin-destination flow counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_flows(
    rows: DataFrame,
    origin: str = "s_location_code",
    destination: str = "pickup_location_code",
    by: tuple[str, ...] = (),
    out: str = "counted",
) -> DataFrame:
    """Rows per ``(by..., origin, destination)`` that have a destination.

    Nulls form their own groups; a group whose destination is null has count 0,
    since only non-null destinations are counted.  The aggregate is partial, so
    each map task ships one row per pair it saw.
    """
    return rows.groupBy(*by, origin, destination).agg(F.count(F.col(destination)).alias(out))
