"""Lookups of names by code; Spark chooses how to join from the lookup's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_names(
    df: DataFrame,
    locations: DataFrame,
    columns: tuple[str, ...] = ("s_location_code", "pickup_location_code"),
) -> DataFrame:
    """Replace each code column by the location name of exactly that code.

    A null code, a code missing from ``locations`` or a null name gives null.
    The columns keep their names.  ``locations`` must have unique codes.
    """
    out = df
    for i, c in enumerate(columns):
        alias = f"_loc{i}"
        named = locations.select(F.col("code").alias(f"{alias}_code"), F.col("name").alias(f"{alias}_name"))
        out = (
            out.join(named, out[c] == named[f"{alias}_code"], "left")
            .withColumn(c, F.col(f"{alias}_name"))
            .drop(f"{alias}_code", f"{alias}_name")
        )
    return out
