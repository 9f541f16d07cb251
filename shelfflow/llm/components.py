"""Connected components of a large undirected graph, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.storage import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    around = links.select(
        F.explode(
            F.array(
                F.struct(F.col("node"), F.col("low").alias("other")),
                F.struct(F.col("low").alias("node"), F.col("node").alias("other")),
            )
        ).alias("e")
    ).select("e.*")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    return (
        around.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return (
        links.join(least, "node")
        .select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        .where(F.col("node") > F.col("low"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that an edge links to a smaller one.

    ``edges`` has two long columns; direction, repeats and loops do not matter.
    ``root`` is the smallest node that links reach.  Nodes missing from the
    result are their own root.  Each round shuffles the links by node, never
    gathers a component in one place, and the links end as one star around each
    root after a number of rounds that grows with the logarithm of the graph.
    """
    a, b = edges.columns
    links = saved(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == state or now[0] == 0:
            return links.select("node", F.col("low").alias("root"))
        state = now
        links = saved(_small_star(_large_star(links)), "links")


def block_roots(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that links reach within one block of compared rows and columns.

    ``linked[i, j]`` says that ``rows[i]`` and ``columns[j]`` are linked.  One
    edge from each id to its root then carries all the block's connections.
    """
    far = np.iinfo(np.int64).max
    by_row, by_column = rows.copy(), columns.copy()
    while True:
        new_row = np.minimum(by_row, np.where(linked, by_column, far).min(axis=1, initial=far))
        new_column = np.minimum(by_column, np.where(linked, new_row[:, None], far).min(axis=0, initial=far))
        if np.array_equal(new_row, by_row) and np.array_equal(new_column, by_column):
            return by_row, by_column
        by_row, by_column = new_row, new_column
