"""Test the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from railtally.functions.times import hour_partition_columns
from railtally.operators.joins import join_summary, sharing_keys
from railtally.plans.catalog import all_queries
from railtally.reporting.views import publish_views
from railtally.sources.hours import HourPartition, is_in_hours
from tests.support import utc_time, row_multiset, movements, physical_plan

QUERIES = all_queries()


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_query_uses_column_pruning_and_predicate_pushdown(spark, hostile):
    plan = physical_plan(QUERIES["top_late_company"](spark, hostile))

    assert (
        "struct<actual_timestamp:timestamp,toc_id:string,variation_status:string>"
        in plan
    )
    assert "EqualTo(variation_status,LATE)" in plan
    assert "GreaterThanOrEqual(actual_timestamp," in plan
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)


def test_companies_are_broadcast_only_below_threshold(spark, hostile):
    broadcast_join_df = QUERIES["fct_movements"](spark, hostile)
    assert count_plan_nodes(physical_plan(broadcast_join_df), "Exchange") == 0

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10"):
        shuffle_join_df = QUERIES["fct_movements"](spark, hostile)
        assert "Broadcast" not in physical_plan(shuffle_join_df)
        assert row_multiset(shuffle_join_df) == row_multiset(broadcast_join_df)


def test_recent_late_movements_prunes_older_partitions(spark, hostile):
    plan = physical_plan(QUERIES["recent_late_movements"](spark, hostile))
    assert re.search(r"PartitionFilters: .*dt#\d+ >= 2025-10-22", plan)


def test_recent_views_prune_older_partitions(spark, lake):
    publish_views(lake, today=date(2025, 7, 4))
    for view in ("top_late_company", "top_on_time_company"):
        plan = physical_plan(spark.table(f"reporting.{view}"))
        assert re.search(r"PartitionFilters: .*dt#\d+ >= 2025-07-01", plan)


@pytest.mark.parametrize("join", [join_summary, sharing_keys])
def test_skewed_key_is_split_when_summary_cannot_be_broadcast(spark, join):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id")
    )

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "64"
        ),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
    ):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count(), "key")
        rows_per_task = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .groupby("task")
            .size()
        )

    assert rows_per_task.sum() == 90_000
    assert rows_per_task.max() <= 9_000


def test_is_in_hours_prunes_partitions(spark, lake):
    df = movements(
        spark,
        [
            {"actual_timestamp": utc_time("07:00")},
            {"actual_timestamp": utc_time("08:00")},
        ],
    )
    lake.movements.replace(df.withColumns(hour_partition_columns("actual_timestamp")))

    plan = physical_plan(
        lake.movements.read().where(is_in_hours([HourPartition("2025-07-01", "07")]))
    )
    assert "hour=07" in plan and "hour=08" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "decode_messages",
        "event_hour_partitions",
        "wire_time_audit",
        "ingest_lag_by_hour",
        "raw_hour_scan",
        "reconcile_raw_with_table",
    ],
)
def test_each_record_is_parsed_once(spark, hostile, name):
    assert (
        physical_plan(QUERIES[name](spark, hostile)).count(
            "from_json(StructField(found,"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "staging_data_tests",
        "movement_column_profile",
        "late_rate_anomalies",
        "network_snapshots",
        "segment_delay_gain",
        "station_dwell_times",
        "disruption_spells",
    ],
)
def test_movements_are_scanned_once(spark, hostile, name):
    result_df = QUERIES[name](spark, hostile)
    result_df.collect()

    executed_plan = (
        result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[actual_timestamp", executed_plan)) == 1
