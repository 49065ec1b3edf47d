"""Detect anomalous train journeys by comparing each with the baseline for its service."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    delay_seconds,
    all_non_empty,
    is_valid_train_id,
    all_not_null,
)
from railtally.functions.times import seconds_between
from railtally.operators.joins import join_summary
from railtally.scratch import materialize

SERVICE_COLUMN = "train_service_code"

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class JourneyMetric(NamedTuple):
    """A journey metric. `least_spread` floors the z-score scale to ignore noise in low-variance services."""

    name: str
    least_spread: float


METRICS_BY_ASPECT = {
    "route": (JourneyMetric("route_rarity", 0.05),),
    "timing": (
        JourneyMetric("duration_minutes", 5),
        JourneyMetric("delay_swing_minutes", 3),
    ),
    "reporting": (
        JourneyMetric("report_count", 2),
        JourneyMetric("manual_share", 0.15),
    ),
}
_METRIC_NAMES = [
    metric.name for metrics in METRICS_BY_ASPECT.values() for metric in metrics
]


def compute_journey_metrics(movements: DataFrame) -> DataFrame:
    """Compute journey metrics per train and service.

    `route_rarity` is the fraction of the service's trains that don't report at a location, averaged
    over the train's own locations. `delay_swing_minutes` is its maximum delay minus its minimum delay.
    """
    location_stats = materialize(
        movements.filter(
            is_valid_train_id() & all_non_empty(SERVICE_COLUMN, "loc_stanox")
        )
        .filter(all_not_null("actual_timestamp"))
        .groupBy(SERVICE_COLUMN, "train_id", "loc_stanox")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("event_source") == "MANUAL").alias("manual_reports"),
            F.min("actual_timestamp").alias("first"),
            F.max("actual_timestamp").alias("last"),
            F.min(delay_seconds()).alias("least_delay"),
            F.max(delay_seconds()).alias("most_delay"),
        )
    )
    trains_per_location = location_stats.groupBy(SERVICE_COLUMN, "loc_stanox").agg(
        F.count("*").alias("callers")
    )
    trains_per_service = location_stats.groupBy(SERVICE_COLUMN).agg(
        F.count_distinct("train_id").alias("service_trains")
    )
    delay_range = F.coalesce(F.max("most_delay") - F.min("least_delay"), F.lit(0))
    return (
        join_summary(
            location_stats,
            trains_per_location.join(trains_per_service, SERVICE_COLUMN),
            SERVICE_COLUMN,
            "loc_stanox",
        )
        .groupBy("train_id", SERVICE_COLUMN, "service_trains")
        .agg(
            (1 - F.avg("callers") / F.col("service_trains")).alias("route_rarity"),
            (seconds_between(F.min("first"), F.max("last")) / 60).alias(
                "duration_minutes"
            ),
            (delay_range / 60).alias("delay_swing_minutes"),
            F.sum("reports").alias("report_count"),
            (F.sum("manual_reports") / F.sum("reports")).alias("manual_share"),
        )
    )


def compute_service_quartiles(journeys: DataFrame) -> DataFrame:
    """Compute approximate quartiles of each metric per service, as a baseline robust to outliers."""
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1_000).alias(f"{name}_quartiles")
        for name in _METRIC_NAMES
    )
    return journeys.groupBy(SERVICE_COLUMN).agg(*quartiles)


def score_journeys(movements: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each journey's metrics with a robust z-score per aspect.

    `score` is the highest of the three aspect scores, `aspect` is the aspect it came from, and
    `is_unusual` flags scores above `threshold`.
    """
    journeys = materialize(compute_journey_metrics(movements))
    scores = {
        f"{aspect}_score": F.array_max(F.array(*map(_robust_z_score, metrics)))
        for aspect, metrics in METRICS_BY_ASPECT.items()
    }
    top_aspect = F.greatest(
        *(
            F.struct(F.col(f"{a}_score").alias("score"), F.lit(a).alias("aspect"))
            for a in METRICS_BY_ASPECT
        )
    )
    return (
        join_summary(journeys, compute_service_quartiles(journeys), SERVICE_COLUMN)
        .withColumns(scores)
        .select(*journeys.columns, *scores)
        .withColumns({"score": top_aspect["score"], "aspect": top_aspect["aspect"]})
        .withColumn("is_unusual", F.col("score") > threshold)
    )


def _robust_z_score(metric: JourneyMetric) -> Column:
    quartiles = F.col(f"{metric.name}_quartiles")
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(metric.least_spread)
    )
    return F.abs(F.col(metric.name) - quartiles[1]) / scale
