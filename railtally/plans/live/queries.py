"""Queries that replay the dataset through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.reports import LATE, has_status
from railtally.schemas import HOUR_COLUMNS
from railtally.scratch import create_scratch_dir
from railtally.sources.dataset import Dataset
from railtally.sources.lake import Lake
from railtally.streaming import dashboards, ingestion
from railtally.streaming.feed_monitor import feed_health
from railtally.streaming.overdue import overdue_alerts
from railtally.streaming.running_times import running_times
from railtally.streaming.sessions import train_sessions


def stream_fact_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into the fact table, bypassing the hourly load."""
    dataset = Dataset(spark, data_dir)
    topic = dataset.stream("topic_messages")
    companies = dataset.read("operating_companies")
    return (
        ingestion.feed_fact(topic, companies, create_scratch_dir(spark)).drain().read()
    )


def stream_raw_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into a table as they land, and aggregate the table by hour."""
    lake = Lake.temporary(spark)
    Dataset(spark, data_dir).restore_raw_zone(lake)
    loaded_df = ingestion.load_raw_files(lake.raw, lake.path("live")).drain().read()
    return loaded_df.groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("actual_timestamp")).alias("untimed_count"),
        F.count_if(has_status(LATE)).alias("late_count"),
        F.count_distinct("train_id").alias("train_count"),
        F.min("actual_timestamp").alias("first_time"),
        F.max("actual_timestamp").alias("last_time"),
    )


def stream_deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered movement reports."""
    topic = Dataset(spark, data_dir).stream("topic_messages")
    return (
        ingestion.deduplicate_reports(topic, create_scratch_dir(spark)).drain().read()
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly status counts, with messages arriving over two hours late counted separately."""
    topic = Dataset(spark, data_dir).stream("topic_messages")
    return (
        dashboards.hourly_status_counts(topic, create_scratch_dir(spark)).drain().read()
    )


def stream_sliding_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per company over a one-hour window sliding every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    movements = dataset.stream("movements")
    companies = dataset.read("operating_companies")
    return (
        dashboards.sliding_punctuality(movements, companies, create_scratch_dir(spark))
        .drain()
        .read()
    )


def stream_train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's latest known position and status."""
    movements = Dataset(spark, data_dir).stream("movements")
    return (
        dashboards.train_positions(movements, create_scratch_dir(spark)).drain().read()
    )


def stream_never_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the trains that have never been late or off route."""
    dataset = Dataset(spark, data_dir)
    topic = dataset.stream("topic_messages")
    companies = dataset.read("operating_companies")
    return (
        dashboards.never_late_trains(topic, companies, create_scratch_dir(spark))
        .drain()
        .read()
    )


def stream_train_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each train's movements, splitting on inactivity gaps of over 30 minutes."""
    movements = Dataset(spark, data_dir).stream("movements")
    return train_sessions(movements, create_scratch_dir(spark)).drain().read()


def stream_departure_arrival_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running times between reporting points, and departures with no matching arrival."""
    movements = Dataset(spark, data_dir).stream("movements")
    return running_times(movements, create_scratch_dir(spark)).drain().read()


def stream_overdue_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for trains whose next report is overdue."""
    movements = Dataset(spark, data_dir).stream("movements")
    return overdue_alerts(movements, create_scratch_dir(spark)).drain().read()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed frames, redeliveries, malformed frames and messages per five-minute window."""
    frames = Dataset(spark, data_dir).stream("feed_frames")
    return feed_health(frames, create_scratch_dir(spark)).drain().read()
