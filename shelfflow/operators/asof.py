"""As-of join: the latest state at or before each probe time, per key.

Spark has no native as-of join.  Pairing every probe with every earlier state
of its key would emit all pairs within a key, so instead the distinct probe
keys and the states are unioned and one ordered window carries the latest
state forward.  Probes are made distinct first, with map-side aggregation, so
a key that appears in a third of all rows still brings at most one probe per
distinct probe time into its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_states(
    probes: DataFrame,
    states: DataFrame,
    key: str,
    probe_time: str,
    state_time: str,
    value_columns: list[str],
) -> DataFrame:
    """For every distinct ``(key, probe_time)`` of ``probes``, the state with the
    greatest ``state_time`` not after ``probe_time``.

    Returns ``key``, ``probe_time`` and a struct column ``state`` holding
    ``value_columns`` (null when the key has no earlier state).  Exact repeated
    states are harmless: equal rows carry equal values.
    """
    state_struct = F.struct(*[F.col(c) for c in value_columns])
    state_type = states.select(state_struct.alias("s")).schema["s"].dataType
    probe_side = (
        probes.select(F.col(key).alias("_k"), F.col(probe_time).alias("_t"))
        .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .distinct()
        .select("_k", "_t", F.lit(1).alias("_side"), F.lit(None).cast(state_type).alias("_state"))
    )
    state_side = states.select(
        F.col(key).alias("_k"),
        F.col(state_time).alias("_t"),
        F.lit(0).alias("_side"),
        state_struct.alias("_state"),
    ).where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    # States sort before probes at the same instant: "not after" includes equality.
    w = Window.partitionBy("_k").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        probe_side.unionByName(state_side)
        .withColumn("_found", F.last("_state", ignorenulls=True).over(w))
        .where(F.col("_side") == 1)
        .select(F.col("_k").alias(key), F.col("_t").alias(probe_time), F.col("_found").alias("state"))
    )
