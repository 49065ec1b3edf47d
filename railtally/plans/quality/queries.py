"""Queries that run data quality checks and audits on the dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from railtally.quality import (
    data_tests,
    feed_audits,
    freshness,
    load_audits,
    table_audits,
)
from railtally.sources.dataset import Dataset
from railtally.sources.lake import Lake

CHECK_TIMES = tuple(
    datetime(2025, 10, 26, hour, 30, tzinfo=timezone.utc) for hour in (12, 13, 14)
)


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each declared check on the staged movements and companies."""
    dataset = Dataset(spark, data_dir)
    return data_tests.check_staging(
        dataset.read("movements"), dataset.read("operating_companies")
    )


def quarantine_failing_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid staged movements separately; return invalid rows with their failed checks."""
    movements = Dataset(spark, data_dir).read("movements")
    return data_tests.quarantine_movements(Lake.temporary(spark), movements)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the freshness of the movements table as of each given time."""
    return freshness.check_source_freshness(
        Dataset(spark, data_dir).read("movements"), as_of
    )


def wire_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic timestamps that are missing, invalid, without a UTC offset or not in London time."""
    return feed_audits.audit_timestamp_formats(
        Dataset(spark, data_dir).read("topic_messages")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys present in the feed's movement bodies to detect schema drift."""
    return feed_audits.audit_schema_drift(Dataset(spark, data_dir).read("feed_frames"))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic ingestion lag and count the messages that an end-of-hour refresh would miss."""
    return feed_audits.audit_ingest_lag(Dataset(spark, data_dir).read("topic_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes in the feed."""
    return feed_audits.feed_outages(Dataset(spark, data_dir).read("feed_frames"))


def stale_raw_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly raw partitions that were never refreshed or received files after their last refresh."""
    dataset = Dataset(spark, data_dir)
    return load_audits.find_stale_hours(
        dataset.raw_lines(), dataset.read("refresh_runs")
    )


def reconcile_raw_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the table's records exactly match the raw zone for each hour."""
    dataset = Dataset(spark, data_dir)
    return load_audits.reconcile(dataset.raw_lines(), dataset.read("movements"))


def missing_table_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours missing from the table, which the freshness check cannot detect."""
    return load_audits.missing_hours(Dataset(spark, data_dir).read("movements"))


def company_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids that cause join fan-out in the fact table, are unmatched or are unused."""
    dataset = Dataset(spark, data_dir)
    return table_audits.audit_company_join(
        dataset.read("movements"), dataset.read("operating_companies")
    )


def status_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's reported status with the status derived from its timestamps."""
    return table_audits.audit_status_consistency(
        Dataset(spark, data_dir).read("movements")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate and corrected reports on the daily on-time rate."""
    return table_audits.correction_impact(Dataset(spark, data_dir).read("movements"))


def missed_reporting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations where expected trains fail to report."""
    return table_audits.missed_reporting_points(
        Dataset(spark, data_dir).read("movements")
    )


def movement_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, empty strings and lengths for all 29 stored columns."""
    return table_audits.profile_columns(Dataset(spark, data_dir).read("movements"))
