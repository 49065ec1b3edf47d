"""Predict a train's delay at its terminus, using linear regression on its current delay."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    delay_seconds,
    is_flagged,
    is_valid_train_id,
    all_not_null,
)
from railtally.learning.features import delay_bands, aggregate_weighted_examples
from railtally.operators.joins import join_summary

_DELAY_KNOT_MINUTES = (0, 5, 30)

# A delay change far above this threshold is more likely a bad timestamp than a real change.
_MAX_DELAY_CHANGE_SECONDS = 7200

_TIMESTAMP_COLUMNS = ("actual_timestamp", "planned_timestamp")


def build_examples(movements: DataFrame) -> DataFrame:
    """Return each distinct report before its train terminated, with `finished_at` and the final delay."""
    valid_movements = movements.filter(
        is_valid_train_id() & all_not_null(*_TIMESTAMP_COLUMNS)
    )
    terminations = (
        valid_movements.filter(is_flagged("train_terminated"))
        .groupBy("train_id")
        .agg(
            F.max("actual_timestamp").alias("finished_at"),
            F.max_by(delay_seconds(), F.struct(*_TIMESTAMP_COLUMNS)).alias(
                "final_delay_seconds"
            ),
        )
    )
    reports = join_summary(
        valid_movements.select("train_id", *_TIMESTAMP_COLUMNS).distinct(),
        terminations,
        "train_id",
    )
    return reports.filter(F.col("actual_timestamp") < F.col("finished_at"))


def train(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit the change from current to final delay, or return None if there are no examples.

    Examples get Cauchy loss weights centered on zero change, which bounds the influence of
    outliers caused by bad timestamps.
    """
    delay_change = F.col("final_delay_seconds") - delay_seconds()
    training_data = aggregate_weighted_examples(
        examples,
        _delay_band_features(),
        delay_change,
        1 / (1 + F.pow(delay_change / _MAX_DELAY_CHANGE_SECONDS, 2)),
    )
    if training_data.isEmpty():
        return None
    return LinearRegression(weightCol="weight", regParam=1e-3, solver="normal").fit(
        training_data
    )


def predict(model: LinearRegressionModel | None, reports: DataFrame) -> DataFrame:
    """Add `predicted_delay_seconds`. Without a model, fall back to the current delay."""
    if model is None:
        return reports.withColumn(
            "predicted_delay_seconds", delay_seconds().cast("double")
        )
    scored = model.transform(
        reports.withColumn("features", array_to_vector(_delay_band_features()))
    )
    predicted_delay = delay_seconds() + F.col("prediction")
    return scored.select(
        *reports.columns, predicted_delay.alias("predicted_delay_seconds")
    )


def backtest(movements: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on trains that terminated before `cutoff`, and score examples from `cutoff` onward."""
    examples = build_examples(movements)
    is_before_cutoff = F.col("actual_timestamp") < cutoff
    model = train(examples.filter(is_before_cutoff & (F.col("finished_at") < cutoff)))
    return predict(model, examples.filter(~is_before_cutoff).drop("finished_at"))


def _delay_band_features() -> Column:
    return F.array(*delay_bands(delay_seconds(), _DELAY_KNOT_MINUTES))
