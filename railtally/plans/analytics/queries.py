"""Queries that analyse the dataset's movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.analytics import connections, journeys, locations, network, train_groups
from railtally.sources.dataset import Dataset


def train_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each train's journey: endpoints, maximum delay and completion status."""
    return journeys.summarize_journeys(Dataset(spark, data_dir).read("movements"))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that trains accumulate on each track segment."""
    return journeys.segment_delay_gain(Dataset(spark, data_dir).read("movements"))


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per location and how often they overrun."""
    return journeys.compute_dwell_times(Dataset(spark, data_dir).read("movements"))


def disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of late or off-route running with its start, end and subsequent status."""
    return journeys.disruption_spells(Dataset(spark, data_dir).read("movements"))


def network_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running, late and off-route trains at 15-minute intervals."""
    return journeys.network_snapshots(Dataset(spark, data_dir).read("movements"))


def location_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations per day by number of late trains."""
    return locations.find_delay_hotspots(Dataset(spark, data_dir).read("movements"))


def late_location_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of locations where the same trains are frequently late."""
    return locations.find_frequent_delay_location_sets(
        Dataset(spark, data_dir).read("movements")
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rail network derived from movement reports."""
    return network.find_network_components(Dataset(spark, data_dir).read("movements"))


def fastest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest timetabled running time from the busiest location to each reachable one."""
    return network.find_fastest_routes_from_hub(
        Dataset(spark, data_dir).read("movements")
    )


def location_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank from the network's traffic."""
    return network.compute_location_page_rank(
        Dataset(spark, data_dir).read("movements")
    )


def train_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the ids of renamed trains and flag chains in which any id was disrupted."""
    return train_groups.build_identity_chains(
        Dataset(spark, data_dir).read("movements")
    )


def knock_on_delay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group severely delayed trains that were at the same location at the same time."""
    return train_groups.find_knock_on_delay_groups(
        Dataset(spark, data_dir).read("movements")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed timetabled connections per day and location."""
    return connections.missed_connections(Dataset(spark, data_dir).read("movements"))
