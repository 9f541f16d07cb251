"""Version resolution over the history: latest version, ordered change steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    history: DataFrame, key: str | list[str] = "hold_id", stamp: str = "modified_epoch"
) -> DataFrame:
    """Rows at the greatest ``stamp`` of their ``key`` (one or more columns), ties kept.

    Rows with a null key or stamp are left out.  ``rank() == 1`` lets Catalyst
    insert a partial group limit before the shuffle, so each map task already
    drops superseded versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(stamp).desc())
    not_null = F.col(stamp).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        history.where(not_null)
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_previous(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``_prev_<c>`` for each column: its value on the previous row of the same key,
    and ``_has_prev`` telling whether such a row exists."""
    w = Window.partitionBy(key).orderBy(*order)
    out = df.withColumn("_has_prev", F.lag(F.lit(True), 1).over(w).isNotNull())
    for c in columns:
        out = out.withColumn(f"_prev_{c}", F.lag(F.col(c), 1).over(w))
    return out


def differs(a: str | F.Column, b: str | F.Column) -> F.Column:
    """Null-safe inequality: two nulls are equal, a null and a value differ."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return ~a.eqNullSafe(b)


def max_epoch_per_hold(history: DataFrame, key: str = "hold_id", stamp: str = "modified_epoch") -> DataFrame:
    """The greatest stamp of each key (a partial aggregate)."""
    return history.groupBy(key).agg(F.max(stamp).alias(stamp))


def latest_by_join_back(history: DataFrame, key: str = "hold_id", stamp: str = "modified_epoch") -> DataFrame:
    """Latest versions as the greatest stamp per key joined back to the rows, ties kept.

    Equal to ``latest_version``; it aggregates before its shuffle but reads the
    history twice, so ``latest_version`` is the default.
    """
    top = max_epoch_per_hold(history, key, stamp)
    return history.join(top, [key, stamp], "left_semi")
