"""The location flow network: connected networks and a stationary importance rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.operators.graph import connected_components, pagerank
from shelfflow.plans.reports import flow_by_code


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-to-pickup links with a positive all-time count and both codes present."""
    return flow_by_code(spark, data_dir).where(
        (F.col("counted") > 0) & F.col("s_location_code").isNotNull() & F.col("pickup_location_code").isNotNull()
    ).select(F.col("s_location_code").alias("src"), F.col("pickup_location_code").alias("dst"), F.col("counted").alias("weight"))


def flow_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location codes grouped into networks connected by any hold flow (undirected)."""
    labels = connected_components(flow_edges(spark, data_dir))
    return labels.select(F.col("node").alias("code"), "component")


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of locations in the count-weighted directed flow network."""
    ranks = pagerank(flow_edges(spark, data_dir))
    return ranks.select(F.col("node").alias("code"), "rank")
