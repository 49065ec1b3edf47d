"""Predict whether a train will be late at its next report, using a regression tree on its current state."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.analytics.journeys import pair_consecutive_reports
from railtally.functions.reports import DEPARTURE, delay_seconds, is_valid_train_id
from railtally.functions.times import to_local_timestamp
from railtally.learning.features import clip, aggregate_weighted_examples
from railtally.scratch import materialize

LATE_THRESHOLD_SECONDS = 60


def build_examples(movements: DataFrame) -> DataFrame:
    """Return each report that has a successor, with the `next_late` label and the time it became known."""
    late_threshold = F.timestamp_add(
        "SECOND", F.lit(LATE_THRESHOLD_SECONDS), "next.planned_timestamp"
    )
    return (
        pair_consecutive_reports(movements)
        .filter(F.col("next").isNotNull())
        .withColumn("answered_at", F.col("next.actual_timestamp"))
        .withColumn("next_late", F.col("answered_at") >= late_threshold)
        .drop("next")
    )


def train(examples: DataFrame) -> DecisionTreeRegressionModel | None:
    """Fit the model, or return None if there are no examples.

    Each leaf predicts its fraction of positive labels, which is always a valid probability.
    Logistic regression coefficients would diverge for trains whose outcome is certain.
    """
    training_data = aggregate_weighted_examples(
        examples, _build_features(), F.col("next_late").cast("double"), F.lit(1)
    )
    if training_data.isEmpty():
        return None
    tree = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=6,
        maxBins=128,
        minWeightFractionPerNode=0.005,
        seed=0,
    )
    return tree.fit(training_data)


def predict(model: DecisionTreeRegressionModel | None, reports: DataFrame) -> DataFrame:
    """Add `probability`. Without a model, predict that a train will be late only if it is late now."""
    if model is None:
        return reports.withColumn(
            "probability", (delay_seconds() >= LATE_THRESHOLD_SECONDS).cast("double")
        )
    scored = model.transform(
        reports.withColumn("features", array_to_vector(_build_features()))
    )
    return scored.select(
        *reports.columns, clip(F.col("prediction"), 0, 1).alias("probability")
    )


def backtest(movements: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on examples whose labels were known before `cutoff`, and score examples from `cutoff` onward."""
    examples = materialize(build_examples(movements))
    model = train(examples.filter(F.col("answered_at") < cutoff))
    return predict(
        model, examples.filter(F.col("actual_timestamp") >= cutoff).drop("answered_at")
    )


def _build_features() -> Column:
    """Build the feature array: current delay, departure flag, London local hour and valid train ID flag.

    The last flag matters because, with the placeholder ID, the next report may belong to any train.
    """
    return F.array(
        delay_seconds(),
        (F.col("event_type") == DEPARTURE).cast("double"),
        F.hour(to_local_timestamp("actual_timestamp")),
        is_valid_train_id().cast("double"),
    )
