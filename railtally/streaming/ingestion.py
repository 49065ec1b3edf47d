"""Streaming ingestion jobs that write records to the topic, to tables and to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import all_not_null
from railtally.ingest.feed import encode_messages, extract_localized_movements
from railtally.ingest.messages import (
    decode_movements,
    get_offset_columns,
    get_malformed_messages,
)
from railtally.ingest.records import parse_movement_lines
from railtally.reporting.models import REPORTED_FIELDS, with_company_name
from railtally.schemas import HOUR_COLUMNS, HOURLY_MOVEMENT_SCHEMA
from railtally.sources.raw_zone import RawZone
from railtally.sources.topics import Topic
from railtally.streaming.job import StreamJob
from railtally.streaming.sinks import append_rows, append_updates

REPORT_KEY = ("train_id", "event_type", "loc_stanox", "actual_timestamp")


def publish_movements(
    frames: DataFrame, topic: Topic, checkpoint_dir: str
) -> StreamJob:
    """Publish each movement in a stream of frames as one message, with timestamps in London time."""
    messages = encode_messages(extract_localized_movements(frames))
    return StreamJob([topic.writer(messages, checkpoint_dir)], topic.contents)


def quarantine_messages(messages: DataFrame, job_dir: str) -> StreamJob:
    """Quarantine the malformed messages that landing drops, with their raw bytes and rejection reason."""
    return append_rows(get_malformed_messages(messages), job_dir)


def load_raw_files(raw_zone: RawZone, job_dir: str) -> StreamJob:
    """Incrementally append records from new raw files to a table partitioned like the raw zone."""
    records = parse_movement_lines(raw_zone.line_stream(), keep_broken=False)
    return append_rows(
        records.select(HOURLY_MOVEMENT_SCHEMA.names), job_dir, *HOUR_COLUMNS
    )


def feed_fact(messages: DataFrame, companies: DataFrame, job_dir: str) -> StreamJob:
    """Append fact rows directly from the topic, including their offset columns."""
    staged = (
        decode_movements(messages, REPORTED_FIELDS)
        .select(*get_offset_columns(messages), *REPORTED_FIELDS)
        .withColumnRenamed("actual_timestamp", "actual_timestamp_utc")
    )
    return append_rows(with_company_name(staged, companies), job_dir)


def deduplicate_reports(messages: DataFrame, job_dir: str) -> StreamJob:
    """Deduplicate reports on `REPORT_KEY`. Messages with a null key field go to `<job_dir>/set_aside`.

    `dropDuplicates` would shuffle every duplicate of a report to one task, whereas an aggregation
    combines them map-side first. The state holds the processing times of the first and latest
    batches that contained the report, and the report is new only while the two are equal.
    """
    decoded = decode_movements(messages, REPORT_KEY)
    new_reports = (
        decoded.filter(all_not_null(*REPORT_KEY))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*REPORT_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    dedup_job = append_updates(new_reports, job_dir)
    null_key_messages = decoded.filter(~all_not_null(*REPORT_KEY)).select(
        messages.columns
    )
    quarantine_job = append_rows(null_key_messages, f"{job_dir}/set_aside")
    return StreamJob([*dedup_job.writers, *quarantine_job.writers], dedup_job.read)
