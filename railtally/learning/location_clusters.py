"""Cluster locations by their shares of early, on-time and late reports."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import EARLY, LATE, ON_TIME, has_status, all_non_empty
from railtally.scratch import materialize

_STATUS_BY_SHARE_COLUMN = {
    "early_share": EARLY,
    "on_time_share": ON_TIME,
    "late_share": LATE,
}


def build_location_profiles(movements: DataFrame) -> DataFrame:
    """Return each location's `record_count` and its shares of the three statuses."""
    shares = (
        F.avg(has_status(status).cast("double")).alias(name)
        for name, status in _STATUS_BY_SHARE_COLUMN.items()
    )
    return (
        movements.filter(
            has_status(*_STATUS_BY_SHARE_COLUMN.values()) & all_non_empty("loc_stanox")
        )
        .groupBy("loc_stanox")
        .agg(F.count("*").alias("record_count"), *shares)
    )


def cluster_locations(
    movements: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return the location profiles with a k-means `cluster_id`, weighting all locations equally.

    Identical profiles are fitted as one weighted point. If there are at most `num_clusters` distinct
    profiles, each gets its own cluster.
    """
    profiles = materialize(build_location_profiles(movements))
    weighted_points = profiles.groupBy(*_STATUS_BY_SHARE_COLUMN).count()
    features = F.array(*_STATUS_BY_SHARE_COLUMN)

    sample_points = sorted(
        list(point)
        for point in weighted_points.select(*_STATUS_BY_SHARE_COLUMN).take(
            num_clusters + 1
        )
    )
    if len(sample_points) <= num_clusters:
        position = F.array_position(
            F.lit(sample_points).cast("array<array<double>>"), features
        )
        return profiles.withColumn("cluster_id", (position - 1).cast("int"))

    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        predictionCol="cluster_id",
        tol=1e-3,
    )
    training_data = weighted_points.withColumn("features", array_to_vector(features))
    model = k_means.fit(training_data)
    if len(model.clusterCenters()) < num_clusters:
        # With few points, the default initialization can yield fewer than k centers; random initialization cannot.
        model = k_means.setInitMode("random").fit(training_data)
    return model.transform(
        profiles.withColumn("features", array_to_vector(features))
    ).drop("features")
