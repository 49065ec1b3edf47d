"""Queries for each ingestion stage from the feed to the raw zone."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.json_text import parse_object
from railtally.functions.times import partition_id
from railtally.ingest import feed, messages
from railtally.jobs.refresh import count_rows_per_hour
from railtally.schemas import HOUR_COLUMNS, MOVEMENT_FIELDS, TIME_FIELDS, string_schema
from railtally.scratch import materialize
from railtally.sources.dataset import Dataset
from railtally.sources.lake import Lake
from railtally.sources.topics import FlushPolicy, FolderTopic
from railtally.streaming import ingestion, landing

RESTART_AT = datetime(2025, 10, 26, 9, tzinfo=timezone.utc)


def explode_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed message of any type, with its queue time in UTC and London time."""
    return feed.explode_messages(Dataset(spark, data_dir).read("feed_frames"))


def movement_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 29 raw fields of every movement in the feed."""
    return feed.extract_movement_bodies(
        Dataset(spark, data_dir).read("feed_frames")
    ).select("body.*")


def publish_feed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's movements as flat messages with London timestamps, and read them back."""
    lake = Lake.temporary(spark)
    frames = Dataset(spark, data_dir).stream("feed_frames")
    topic = FolderTopic(spark, lake.path("topic"))
    published_df = (
        ingestion.publish_movements(frames, topic, lake.checkpoint("publish"))
        .drain()
        .read()
    )
    return messages.decode_messages(published_df).select(*MOVEMENT_FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 29 fields of every parseable topic message as strings."""
    decoded_df = messages.decode_messages(
        Dataset(spark, data_dir).read("topic_messages")
    )
    return decoded_df.select("message_offset", *MOVEMENT_FIELDS)


def normalize_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four time fields of every parseable topic message to UTC timestamps."""
    decoded_df = messages.decode_movements(
        Dataset(spark, data_dir).read("topic_messages"), TIME_FIELDS
    )
    return decoded_df.select("message_offset", *TIME_FIELDS)


def event_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw zone and table partitions of each parseable topic message."""
    partitioned_df = messages.assign_event_hour_partitions(
        Dataset(spark, data_dir).read("topic_messages")
    )
    return partitioned_df.select(
        "message_offset", *HOUR_COLUMNS, partition_id().alias("partition_id")
    )


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as hourly NDJSON partitions, and read back each record's main fields."""
    lake = Lake.temporary(spark)
    topic = Dataset(spark, data_dir).stream("topic_messages")
    landed_df = (
        landing.land_messages(topic, lake.raw, lake.checkpoint("land")).drain().read()
    )
    record_schema = string_schema(
        [
            "train_id",
            "toc_id",
            "event_type",
            "variation_status",
            "actual_timestamp",
            "planned_timestamp",
        ]
    )
    parsed_df = landed_df.withColumn(
        "record", parse_object(F.col("line_text"), record_schema)
    )
    return parsed_df.select(*HOUR_COLUMNS, "record.*")


def resume_raw_landing(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate checkpoint recovery, counting rows per partition after partial, resumed and no-op runs."""
    lake = Lake.temporary(spark)
    messages_df = Dataset(spark, data_dir).read("topic_messages")
    topic = FolderTopic(spark, lake.path("topic"))
    is_before_restart = F.col("broker_time") < restart_at

    counts = []
    for run_name, batch_filter in {
        "first": is_before_restart,
        "second": ~is_before_restart,
        "third": None,
    }.items():
        if batch_filter is not None:
            messages_df.filter(batch_filter).write.mode("append").parquet(topic.path)
        job = landing.land_messages(topic.messages(), lake.raw, lake.checkpoint("land"))
        counts.append(
            materialize(
                count_rows_per_hour(job.drain().read(), f"rows_after_{run_name}")
            )
        )
    return reduce(
        lambda left, right: left.join(right, list(HOUR_COLUMNS), "full"), counts
    ).fillna(0)


def micro_batch_flush(
    spark: SparkSession, data_dir: str, flush: FlushPolicy = FlushPolicy()
) -> DataFrame:
    """Land the topic and report on each flush, capped by default at 1,000 records and 60 seconds."""
    lake = Lake.temporary(spark)
    topic = Dataset(spark, data_dir).stream("topic_messages")
    job = landing.land_in_strict_flushes(
        topic, lake.raw, lake.checkpoint("land"), flush
    )
    return landing.build_flush_report(job.drain().read(), flush)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages dropped during landing, and return them with their rejection reasons."""
    topic = Dataset(spark, data_dir).stream("topic_messages")
    job = ingestion.quarantine_messages(topic, Lake.temporary(spark).path("quarantine"))
    return job.drain().read().drop("payload")
