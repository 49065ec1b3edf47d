"""Exact integer percentiles without collecting a group's raw values in one task.

Rows are first counted by key and value, with partial aggregation before the shuffle. The window then
processes one row per distinct value, so for durations in seconds its size depends on the value range,
not the row count. Group a histogram by its key and apply the aggregates below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, key: str, value: Column, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram of `value` for each key. `extra_aggs` are additional aggregates per value."""
    counts = df.groupBy(key, value.alias("value")).agg(
        F.count("*").alias("rows"), *extra_aggs
    )
    return build_histogram_from_counts(counts, key)


def build_histogram_from_counts(counts: DataFrame, key: str) -> DataFrame:
    """Build a histogram from pre-aggregated `rows` counts per key and `value`."""
    running_window = Window.partitionBy(key).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "rows_up_to": F.sum("rows").over(running_window),
            "key_rows": F.sum("rows").over(full_window),
        }
    )


def row_count() -> Column:
    """Return the number of input rows that a histogram represents."""
    return F.sum("rows")


def mean() -> Column:
    """Return the mean value, weighted by row count."""
    return F.sum(F.col("value").cast("double") * F.col("rows")) / row_count()


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of rows at or below it (nearest rank)."""
    meets_threshold = F.col("rows_up_to") * 100 >= F.col("key_rows") * percent
    return F.min(F.when(meets_threshold, F.col("value")))


def histogram_max() -> Column:
    """Return the maximum value."""
    return F.max("value")
