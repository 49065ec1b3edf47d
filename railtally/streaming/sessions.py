"""Sessionize train activity. Late-arriving reports can extend or merge existing sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import LATE, has_status, all_not_null
from railtally.functions.times import time_bucket_start
from railtally.operators.sequences import merge_spans
from railtally.schemas import BIGINT, TIMESTAMP, STRING, build_schema
from railtally.session import ROWS_PER_TASK, estimate_num_tasks
from railtally.sources.keyed_table import collect_date_partitions
from railtally.streaming.job import StreamJob
from railtally.streaming.sinks import (
    PARTITION_TIME_COLUMN,
    merge_batches_with_partition_time,
    open_time_partitioned_table,
)

SESSION_SCHEMA = build_schema(
    train_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    report_count=BIGINT,
    late_count=BIGINT,
)


def train_sessions(
    movements: DataFrame, job_dir: str, session_gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain a table of each train's sessions, split wherever inactivity exceeds `session_gap`.

    All sessions of a train are stored in one date partition. Each batch is merged with the stored
    sessions of its trains, and other partitions are neither read nor rewritten.
    """
    sessions_table = open_time_partitioned_table(
        movements.sparkSession,
        f"{job_dir}/table",
        SESSION_SCHEMA,
        "train_id",
        "started_at",
    )

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        late_count = F.count_if(has_status(LATE)).alias("late_count")
        return aggregate_activity_buckets(
            batch_df, session_gap, F.count("*").alias("report_count"), late_count
        )

    def merge_batch(buckets: DataFrame, version: int) -> None:
        stored_sessions = sessions_table.read(
            version - 1, collect_date_partitions(buckets, PARTITION_TIME_COLUMN)
        ).join(buckets, "train_id", "left_semi")
        sum_exprs = (F.sum(name).alias(name) for name in ("report_count", "late_count"))
        merged_sessions = merge_spans(
            buckets.unionByName(stored_sessions),
            "train_id",
            session_gap,
            *sum_exprs,
            F.min(PARTITION_TIME_COLUMN).alias(PARTITION_TIME_COLUMN),
        )
        sessions_table.replace(version, stored_sessions, merged_sessions)

    reports = select_timestamped_reports(movements, "variation_status")
    writer = merge_batches_with_partition_time(
        reports, job_dir, "train_id", "actual_timestamp", summarize_batch, merge_batch
    )
    return StreamJob(
        [writer], lambda: sessions_table.read().drop(PARTITION_TIME_COLUMN)
    )


def select_timestamped_reports(movements: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the train ID, event time and `extra_cols`, dropping reports with a null ID or event time."""
    required_cols = ("train_id", "actual_timestamp")
    return movements.filter(all_not_null(*required_cols)).select(
        *required_cols, *extra_cols
    )


def aggregate_activity_buckets(
    reports: DataFrame, bucket_size: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Aggregate reports into one span per train and time bucket, from the first event time to the last."""
    event_time = F.col("actual_timestamp")
    if (row_count := reports.count()) > ROWS_PER_TASK:
        # Narrow data compresses so well that one task may read many millions of rows. Repartitioning by
        # input partition ID as well as train keeps a skewed train spread out until partial aggregation.
        reports = reports.repartition(
            estimate_num_tasks(reports.sparkSession, row_count),
            "train_id",
            F.spark_partition_id(),
        )
    return (
        reports.groupBy(
            "train_id", time_bucket_start(event_time, bucket_size).alias("slot")
        )
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            *agg_exprs,
        )
        .drop("slot")
    )
