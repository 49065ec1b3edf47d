"""Alerts for trains that miss the deadline for their next report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.reports import minutes_to_next_report
from railtally.operators.sequences import merge_spans
from railtally.schemas import TIMESTAMP, STRING, build_schema
from railtally.scratch import ScratchSpace
from railtally.session import estimate_num_tasks
from railtally.sources.keyed_table import collect_date_partitions
from railtally.streaming.job import StreamJob
from railtally.streaming.sessions import (
    aggregate_activity_buckets,
    select_timestamped_reports,
)
from railtally.streaming.sinks import (
    PARTITION_TIME_COLUMN,
    merge_batches_with_partition_time,
    open_time_partitioned_table,
)

ALERT_SCHEMA = build_schema(
    train_id=STRING, reported_at=TIMESTAMP, deadline=TIMESTAMP, resumed_at=TIMESTAMP
)
_SPAN_SCHEMA = build_schema(
    train_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    deadline=TIMESTAMP,
    resumed_at=TIMESTAMP,
)


def overdue_alerts(
    movements: DataFrame, job_dir: str, grace_period: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Raise an alert for each missed deadline, and retract it if a late-arriving report met the deadline.

    A report's deadline is its event time plus its running time plus `grace_period`, and is checked
    against the maximum event time seen. Reports at most `grace_period` apart cannot miss a deadline,
    so the state merges them into spans, storing the last report's deadline and the next span's start.
    Each batch reads only its trains' date partitions and the small table of pending deadlines.
    """
    spark = movements.sparkSession
    spans_table = open_time_partitioned_table(
        spark, f"{job_dir}/spans", _SPAN_SCHEMA, "train_id", "started_at"
    )
    pending_table = open_time_partitioned_table(
        spark, f"{job_dir}/waiting", _SPAN_SCHEMA, "train_id"
    )
    alerts_table = open_time_partitioned_table(
        spark, f"{job_dir}/table", ALERT_SCHEMA, "train_id", "reported_at"
    )

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        timeout = F.make_dt_interval(mins=minutes_to_next_report()) + F.lit(
            grace_period
        )
        reports = batch_df.withColumn("deadline", F.col("actual_timestamp") + timeout)
        return aggregate_activity_buckets(
            reports, grace_period, _last_deadline("actual_timestamp")
        )

    def merge_batch(buckets: DataFrame, version: int) -> None:
        partition_dates = collect_date_partitions(buckets, PARTITION_TIME_COLUMN)
        pending_spans = pending_table.read(version - 1)
        stored_spans, stored_alerts = (
            table.read(version - 1, partition_dates).join(
                buckets, "train_id", "left_semi"
            )
            for table in (spans_table, alerts_table)
        )
        with ScratchSpace() as scratch:
            linked_spans = scratch.table(
                _link_spans(buckets, stored_spans, grace_period)
            )
            spans_table.replace(version, stored_spans, linked_spans)

            current_spans = linked_spans.unionByName(
                pending_spans.join(buckets, "train_id", "left_anti")
            )
            max_event_time = current_spans.agg(F.max("ended_at")).scalar()
            overdue_spans = current_spans.filter(
                F.col("deadline") < F.coalesce("resumed_at", max_event_time)
            )
            alerts_table.replace(
                version,
                stored_alerts,
                overdue_spans.withColumnRenamed("ended_at", "reported_at"),
            )

            # Also retain the latest report overall, to carry the maximum event time into the next batch.
            is_pending = F.col("resumed_at").isNull() & (
                F.greatest("deadline", "ended_at") >= max_event_time
            )
            pending_table.replace(
                version, pending_spans, current_spans.filter(is_pending)
            )

    reports = select_timestamped_reports(movements, "next_report_run_time")
    writer = merge_batches_with_partition_time(
        reports, job_dir, "train_id", "actual_timestamp", summarize_batch, merge_batch
    )
    return StreamJob([writer], lambda: alerts_table.read().drop(PARTITION_TIME_COLUMN))


def _last_deadline(time_col: str) -> Column:
    """Return the maximum deadline among the rows with the latest `time_col`."""
    return F.max(F.struct(time_col, "deadline"))["deadline"].alias("deadline")


def _link_spans(
    buckets: DataFrame, stored_spans: DataFrame, grace_period: timedelta
) -> DataFrame:
    num_partitions = estimate_num_tasks(buckets.sparkSession, buckets.count())
    spans = buckets.unionByName(stored_spans.drop("resumed_at")).repartition(
        num_partitions, "train_id"
    )
    train_window = Window.partitionBy("train_id").orderBy("started_at")
    merged_spans = merge_spans(
        spans,
        "train_id",
        grace_period,
        _last_deadline("ended_at"),
        F.min(PARTITION_TIME_COLUMN).alias(PARTITION_TIME_COLUMN),
    )
    return merged_spans.withColumn(
        "resumed_at", F.lead("started_at").over(train_window)
    )
