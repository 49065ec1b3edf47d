"""Skew-tolerant joins against aggregated DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.scratch import materialize

# With a few numeric columns, this many rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def join_summary(
    rows: DataFrame, summary: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per key, tolerating skewed join keys.

    Spark would otherwise run the final aggregation and the join in the same task, which adaptive
    query execution cannot split. Materializing the summary gives it a known size: it is broadcast
    if small, and otherwise uses a regular shuffle join whose skewed partitions are split.
    """
    return rows.join(materialize(summary), list(on), how)


def sharing_keys(rows: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key also appears in `other`, tolerating skew on either side.

    The rebalance hint adds a shuffle between the distinct and the semi join so that adaptive query
    execution can split the join. Nothing is materialized, so this suits use in every streaming micro-batch.
    """
    keys = other.select(*on).distinct().hint("rebalance")
    return rows.join(keys, list(on), "left_semi").select(rows.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows.

    Expects a materialized table with a few fixed-width columns. Broadcasting avoids shuffling the wide
    side of the join. Larger tables use a regular shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
