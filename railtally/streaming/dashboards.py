"""Live dashboard tables.

Each is a streaming aggregation with constant-size state per key. None uses a watermark, so
late-arriving reports are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    LATE,
    OFF_ROUTE,
    ON_TIME,
    has_status,
    all_not_null,
)
from railtally.functions.times import HOUR, hour_start
from railtally.ingest.messages import decode_messages, decode_movements
from railtally.reporting.dashboard import status_counts, with_pct_on_time
from railtally.reporting.models import with_company_name
from railtally.sources.keyed_table import TOMBSTONE_COLUMN
from railtally.streaming.job import StreamJob
from railtally.streaming.sinks import (
    PARTITION_TIME_COLUMN,
    aggregate_with_partition_time,
    upsert_rows,
)

OVERDUE_AFTER = 2 * HOUR


def hourly_status_counts(messages: DataFrame, job_dir: str) -> StreamJob:
    """Count messages per event hour and status, split by whether they reached the topic overdue."""
    is_overdue = F.col("broker_time") > F.col("actual_timestamp") + F.lit(OVERDUE_AFTER)
    counts = (
        decode_movements(messages, ["actual_timestamp", "variation_status"])
        .filter(all_not_null("actual_timestamp"))
        .groupBy(hour_start("actual_timestamp").alias("hour_start"), "variation_status")
        .agg(
            F.count_if(~is_overdue).alias("timely_count"),
            F.count_if(is_overdue).alias("overdue_count"),
        )
    )
    return upsert_rows(
        counts, job_dir, "hour_start", "variation_status", dated_by="hour_start"
    )


def sliding_punctuality(
    movements: DataFrame,
    companies: DataFrame,
    job_dir: str,
    length: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Compute each company's punctuality over sliding event-time windows."""
    counts = (
        with_company_name(movements, companies)
        .groupBy(F.window("actual_timestamp", length, slide_duration), "company_name")
        .agg(*status_counts(LATE, ON_TIME))
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    punctuality = with_pct_on_time(counts)
    return upsert_rows(
        punctuality, job_dir, "window_start", "company_name", dated_by="window_start"
    )


def train_positions(movements: DataFrame, job_dir: str) -> StreamJob:
    """Track each train's latest report by event time, so out-of-order reports can't overwrite it."""
    report = F.struct(
        F.col("actual_timestamp").alias("last_seen_at"),
        "event_type",
        "loc_stanox",
        "variation_status",
        "toc_id",
    )
    reports = movements.filter(all_not_null("train_id", "actual_timestamp"))
    agg_exprs = (F.max(report).alias("latest"), F.count("*").alias("report_count"))
    trains = aggregate_with_partition_time(
        reports, ["train_id"], "actual_timestamp", *agg_exprs
    )
    positions = trains.select(
        "train_id", "latest.*", "report_count", PARTITION_TIME_COLUMN
    )
    return upsert_rows(positions, job_dir, "train_id")


def never_late_trains(
    messages: DataFrame, companies: DataFrame, job_dir: str
) -> StreamJob:
    """Track trains with no late, off-route or null status. One such report removes a train permanently."""
    reports = decode_messages(messages, ["train_id", "toc_id", "variation_status"])
    is_disqualifying = F.col("variation_status").isNull() | has_status(LATE, OFF_ROUTE)
    agg_exprs = (
        F.count("*").alias("record_count"),
        F.bool_or(is_disqualifying).alias(TOMBSTONE_COLUMN),
    )
    key_cols = ("train_id", "company_name")
    trains = aggregate_with_partition_time(
        with_company_name(reports, companies), key_cols, "broker_time", *agg_exprs
    )
    return upsert_rows(trains, job_dir, *key_cols)
