"""Feature engineering and training data preparation for the delay models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.scratch import materialize


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def delay_bands(seconds: Column, knot_minutes: Sequence[float]) -> list[Column]:
    """Split a delay into the minutes below the first knot, between adjacent knots, and above the last.

    A linear model on these features is piecewise linear and extrapolates beyond the outer knots.
    """
    minutes, zero = seconds / 60, F.lit(0)
    inner_bands = [
        clip(minutes, low, high) - low for low, high in pairwise(knot_minutes)
    ]
    return [
        F.least(minutes - knot_minutes[0], zero),
        *inner_bands,
        F.greatest(minutes - knot_minutes[-1], zero),
    ]


def aggregate_weighted_examples(
    examples: DataFrame, features: Column, label: Column, weight: Column
) -> DataFrame:
    """Aggregate examples with identical `features` into their weighted mean `label` and total `weight`.

    Minimising squared error gives the same fit on the aggregated rows as on the examples. Delays are
    whole seconds, so the number of distinct feature vectors levels off as the history grows. The
    history is scanned once, regardless of size, and training then runs on a small table.
    """
    aggregated = examples.groupBy(features.alias("features")).agg(
        (F.sum(label * weight) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("weight"),
    )
    return materialize(aggregated).withColumn("features", array_to_vector("features"))
