"""Queries that train and evaluate models on the dataset's movements."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from railtally.learning import (
    location_clusters,
    next_report,
    terminus_delay,
    volume_forecast,
)
from railtally.learning.unusual_journeys import score_journeys
from railtally.sources.dataset import Dataset

# Train/test split: predictive models train on data known before this time and are evaluated on the rest.
CUTOFF = datetime(2025, 10, 23, tzinfo=timezone.utc)


def predict_next_report_late(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted probability that a train is late at its next report, and the actual outcome."""
    return next_report.backtest(Dataset(spark, data_dir).read("movements"), cutoff)


def predict_terminus_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted and actual terminus delay for each report."""
    return terminus_delay.backtest(Dataset(spark, data_dir).read("movements"), cutoff)


def forecast_hourly_movements(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly record counts per company two days ahead, and return them with the actuals."""
    return volume_forecast.backtest(Dataset(spark, data_dir).read("movements"), cutoff)


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five clusters by their proportions of early, on-time and late reports."""
    return location_clusters.cluster_locations(
        Dataset(spark, data_dir).read("movements")
    )


def unusual_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each train's route, timing and reporting deviate from its service's baseline."""
    return score_journeys(Dataset(spark, data_dir).read("movements"))
