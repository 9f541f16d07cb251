"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join and an aggregate; lineage is cut with reliable
``checkpoint()`` into the session's shared checkpoint folder every few
iterations, and convergence is tested with one small action at those points.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", check_every: int = 4) -> DataFrame:
    """``(node, component)`` where component is the least node reachable through undirected edges.

    Min-label propagation: each round every node takes the least label among
    itself and its neighbours, until no label changes.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    while True:
        current = labels
        for _ in range(check_every):
            offered = links.join(current.withColumnRenamed("node", "a"), "a").select(
                F.col("b").alias("node"), "component"
            )
            current = current.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        current = current.checkpoint()
        changed = (
            current.join(labels.withColumnRenamed("component", "_old"), "node")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = current
        if changed == 0:
            return labels


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-13,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly: ``(node, rank)``, ranks summing to 1.

    With uniform teleport and dangling nodes spread uniformly, the PageRank
    vector is proportional to the solution of ``x = (1 - d)/N + d * P^T x``
    where dangling nodes have no transitions.  That iteration needs no global
    aggregate per step (one join and one aggregate), and the ranks are ``x``
    normalised to sum 1 at the end.  Every step shrinks the error by the damping
    factor, and steps go on until the ranks no longer change.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).cast("double").alias("w"))
    out = e.groupBy("s").agg(F.sum("w").alias("_out"))
    nodes = e.select(F.col("s").alias("node")).unionByName(e.select(F.col("d").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    # A zero-weight self step keeps every node in each step's output.
    transitions = (
        e.join(out, "s")
        .select("s", "d", (F.col("w") / F.col("_out")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("s"), F.col("node").alias("d"), F.lit(0.0).alias("p")))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    for iteration in count(1):
        step = (
            transitions.join(x.withColumnRenamed("node", "s"), "s")
            .groupBy(F.col("d").alias("node"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"))
        )
        if iteration % check_every:
            x = step
            continue
        previous, x = x, step.checkpoint()
        delta = (
            x.join(previous.withColumnRenamed("x", "_old"), "node").agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        )
        if delta is None or delta < tolerance:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
