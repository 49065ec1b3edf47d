"""Test that large micro-batches for live tables are not sorted in only a few tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from railtally.streaming.sessions import aggregate_activity_buckets
from railtally.streaming.sinks import (
    PARTITION_TIME_COLUMN,
    aggregate_with_partition_time,
)
from tests.support import row_multiset, create_df, minutes, physical_plan


def test_partition_times_are_computed_without_sorting(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    rows = [
        ("A", 7),
        ("A", 5),
        ("B", -1),
        ("B", 0),
        ("C", None),
        ("C", 3),
        ("D", min_long),
        (None, max_long),
    ]
    df = create_df(spark, rows, "key string, micros long").withColumn(
        "time", F.timestamp_micros("micros")
    )

    partition_times_df = aggregate_with_partition_time(df, ["key"], "time").select(
        "key", F.unix_micros(PARTITION_TIME_COLUMN)
    )

    assert dict(row_multiset(partition_times_df).elements()) == {
        "A": 5,
        "B": -1,
        "C": None,
        "D": min_long,
        None: max_long,
    }
    assert "Sort" not in physical_plan(partition_times_df)


def test_large_input_partition_is_shuffled_before_aggregation(spark):
    reports_df = spark.range(600_000, numPartitions=1).select(
        (F.col("id") % 1_000).cast("string").alias("train_id"),
        F.timestamp_millis("id").alias("actual_timestamp"),
    )

    buckets_df = aggregate_activity_buckets(
        reports_df, minutes(10), F.count("*").alias("report_count")
    )

    plan_tree = physical_plan(buckets_df).partition("\n\n")[0]
    assert plan_tree.rindex("Exchange") > plan_tree.rindex("Aggregate")
    assert row_multiset(buckets_df, "report_count") == {(600,): 1_000}
