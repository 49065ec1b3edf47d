"""Health metrics for the live feed, aggregated by arrival-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.json_text import with_pushdown_barrier
from railtally.functions.times import time_bucket_start
from railtally.ingest.feed import parse_frame_messages, is_movement
from railtally.schemas import BIGINT, TIMESTAMP, STRING, build_schema
from railtally.sources.keyed_table import KeyedTable, collect_date_partitions
from railtally.streaming.job import StreamJob
from railtally.streaming.sinks import (
    PARTITION_TIME_COLUMN,
    merge_batches_with_partition_time,
    open_time_partitioned_table,
)

_COUNT_COLUMNS = (
    "frame_count",
    "redelivered_count",
    "broken_count",
    "movement_count",
    "other_count",
)
WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)
_DELIVERY_SCHEMA = build_schema(
    message_id=STRING, received_at=TIMESTAMP, frame_count=BIGINT
)


def feed_health(
    frames: DataFrame, job_dir: str, window: timedelta = timedelta(minutes=5)
) -> StreamJob:
    """Maintain counts of frames, redeliveries, malformed frames, and movement and other messages.

    A frame is a redelivery unless it has the earliest arrival time for its `message_id`. Batches
    may arrive out of order, so the first delivery of each ID is stored; if an earlier one arrives,
    the stored one is reclassified as a redelivery in its own window. Each batch reads only the
    date partitions in which its IDs were first seen.
    """
    spark = frames.sparkSession
    first_deliveries_table = open_time_partitioned_table(
        spark, f"{job_dir}/originals", _DELIVERY_SCHEMA, "message_id"
    )
    counts_table = KeyedTable(
        spark, f"{job_dir}/table", WINDOW_SCHEMA, ("window_start",), "window_start"
    )

    def merge_batch(deliveries: DataFrame, version: int) -> None:
        previous_first = first_deliveries_table.read(
            version - 1, collect_date_partitions(deliveries, PARTITION_TIME_COLUMN)
        ).join(deliveries.select("message_id").distinct(), "message_id", "left_semi")
        current_first = _get_first_deliveries(
            deliveries.select(previous_first.columns).unionByName(previous_first)
        )
        first_deliveries_table.replace(version, previous_first, current_first)

        # Count all new frames and previous first deliveries as redeliveries, then subtract the
        # current first deliveries.
        deltas = (
            deliveries.withColumn("redelivered_count", F.col("frame_count"))
            .unionByName(_as_redeliveries(previous_first, 1), allowMissingColumns=True)
            .unionByName(_as_redeliveries(current_first, -1), allowMissingColumns=True)
            .withColumn("window_start", time_bucket_start("received_at", window))
            .transform(_sum_counts_by_window)
        )
        partition_rows = counts_table.read(
            version - 1, collect_date_partitions(deltas, "window_start")
        )
        stored_counts = partition_rows.join(deltas, "window_start", "left_semi")
        counts_table.commit(
            version, _sum_counts_by_window(deltas.unionByName(stored_counts))
        )

    writer = merge_batches_with_partition_time(
        frames, job_dir, "message_id", "received_at", _aggregate_deliveries, merge_batch
    )
    return StreamJob([writer], counts_table.read)


def _aggregate_deliveries(frames: DataFrame) -> DataFrame:
    """Aggregate frame and message counts by message ID and arrival time."""
    messages = F.col("messages")
    movement_count = F.array_size(F.filter(messages, is_movement))
    return (
        frames.withColumn("messages", with_pushdown_barrier(parse_frame_messages()))
        .groupBy("message_id", "received_at")
        .agg(
            F.count("*").alias("frame_count"),
            F.count_if(messages.isNull()).alias("broken_count"),
            F.sum(movement_count).alias("movement_count"),
            F.sum(F.array_size(messages) - movement_count).alias("other_count"),
        )
    )


def _get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each message ID's earliest arrival time and the number of frames received at that time."""
    return (
        deliveries.groupBy(PARTITION_TIME_COLUMN, "message_id", "received_at")
        .agg(F.sum("frame_count").alias("frames"))
        .groupBy(PARTITION_TIME_COLUMN, "message_id")
        .agg(F.min("received_at"), F.min_by("frames", "received_at"))
        .toDF(PARTITION_TIME_COLUMN, *_DELIVERY_SCHEMA.names)
    )


def _as_redeliveries(deliveries: DataFrame, sign: int) -> DataFrame:
    return deliveries.select(
        "received_at", (sign * F.col("frame_count")).alias("redelivered_count")
    )


def _sum_counts_by_window(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("window_start")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        .fillna(0)
    )
