"""Rail network graph analytics. Each report defines an edge from its location to the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    all_non_empty,
    all_not_null,
    minutes_to_next_report,
)
from railtally.operators.graphs import connected_components, page_rank, shortest_paths
from railtally.operators.joins import join_summary
from railtally.scratch import materialize


def find_network_components(movements: DataFrame) -> DataFrame:
    """Label each location with its connected component's ID (lowest location code) and size."""
    components = connected_components(_build_edges(movements))
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("component_size")
    )
    return join_summary(components, component_sizes, "component").select(
        F.col("node").alias("stanox"), "component", "component_size"
    )


def find_fastest_routes_from_hub(movements: DataFrame) -> DataFrame:
    """Find shortest paths, in scheduled minutes, from the busiest location to every reachable one."""
    edges = materialize(
        _build_edges(movements)
        .withColumn("minutes", minutes_to_next_report())
        .filter(all_not_null("minutes"))
        .groupBy("src", "dst")
        .agg(F.min("minutes").alias("weight"), F.count("*").alias("reports"))
    )
    hub = (
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("reports").alias("reports"))
        .orderBy(F.desc("reports"), "node")
        .limit(1)
        .select("node")
    )
    return shortest_paths(edges.drop("reports"), hub).select(
        hub.scalar().alias("hub_stanox"),
        F.col("node").alias("stanox"),
        F.col("cost").alias("run_minutes"),
        F.col("hops").alias("link_count"),
    )


def compute_location_page_rank(movements: DataFrame) -> DataFrame:
    """Compute each location's PageRank, weighting edges by distinct train count."""
    weighted_edges = (
        _build_edges(movements)
        .filter(all_non_empty("train_id"))
        .groupBy("src", "dst")
        .agg(F.count_distinct("train_id").alias("weight"))
    )
    return page_rank(weighted_edges).withColumnRenamed("node", "stanox")


def _build_edges(movements: DataFrame) -> DataFrame:
    edges = movements.withColumnsRenamed(
        {"loc_stanox": "src", "next_report_stanox": "dst"}
    )
    return edges.filter(all_non_empty("src", "dst") & (F.col("src") != F.col("dst")))
