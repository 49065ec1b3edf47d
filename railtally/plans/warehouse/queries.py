"""Queries that run the batch jobs against a copy of the dataset's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.reports import EVENT_KEY
from railtally.functions.times import hour_partition_columns
from railtally.ingest.records import parse_movement_lines
from railtally.jobs import companies, events, refresh
from railtally.jobs.backfill import backfill
from railtally.jobs.compaction import compact_hours
from railtally.jobs.daily_summary import GROUP_COLUMNS, DailySummary
from railtally.jobs.feed_to_table import run_dashboard_pipeline
from railtally.jobs.lifecycle import rebuild_lifecycles
from railtally.schemas import HOUR_COLUMNS, MOVEMENT_FIELDS
from railtally.scratch import materialize
from railtally.sources.company_csv import parse_company_lines
from railtally.sources.dataset import Dataset
from railtally.sources.lake import Lake

_EVENT_SUMMARY_COLUMNS = (
    *EVENT_KEY,
    "actual_timestamp",
    "variation_status",
    "corrected",
)


def raw_hour_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw zone with the movement schema, keeping each row's source file and hourly partition."""
    parsed_df = parse_movement_lines(
        Dataset(spark, data_dir).raw_lines(), keep_broken=True
    )
    return parsed_df.select("file_path", *HOUR_COLUMNS, *MOVEMENT_FIELDS)


def transform_raw_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every hourly raw partition to typed rows in the processed zone, and read them back."""
    lake = Lake.temporary(spark)
    Dataset(spark, data_dir).restore_raw_zone(lake)
    refresh.transform_hours(lake)
    return lake.processed.rows().drop("file_path")


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows and out-of-partition rows that loading each processed hour would read."""
    return refresh.compute_load_statistics(Dataset(spark, data_dir).processed_rows())


def load_processed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every hourly processed partition into the movements table, and report on each load."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)
    dataset.restore_movements(lake)
    return refresh.load_hours(dataset.processed_rows(), lake.movements)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all recorded refresh requests, and return the resulting movements table."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)
    dataset.restore_movements(lake)
    refresh.apply_refresh_requests(
        lake, dataset.read("refresh_runs"), dataset.raw_lines()
    )
    return lake.movements.read()


def refresh_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all recorded refresh requests, and return each outcome: loaded, skipped or rejected."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)
    refresh.apply_refresh_requests(
        lake, dataset.read("refresh_runs"), dataset.raw_lines()
    )
    return lake.run_log.read()


def backfill_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table from the entire raw zone, and report on each hour."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)
    dataset.restore_movements(lake)
    return backfill(lake, dataset.raw_lines())


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end into an empty table, and return counts per hour and company."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)
    companies.load_companies(lake, dataset.read("operating_companies"))
    return run_dashboard_pipeline(lake, dataset.stream("feed_frames"))


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in each hourly raw partition, and report on each partition."""
    return compact_hours(Lake.temporary(spark), Dataset(spark, data_dir).raw_lines())


def load_company_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company CSV into the company table, and read the table back."""
    csv_df = parse_company_lines(Dataset(spark, data_dir).read("company_csv_lines"))
    return companies.load_companies(Lake.temporary(spark), csv_df)


def company_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the company CSV against the current list, and report the movements it would relabel."""
    dataset = Dataset(spark, data_dir)
    csv_df = parse_company_lines(dataset.read("company_csv_lines"))
    return companies.diff_company_lists(
        dataset.read("operating_companies"), csv_df, dataset.read("movements")
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports and apply corrections to build a table with one row per train event."""
    events_df = events.rebuild_events(
        Lake.temporary(spark), Dataset(spark, data_dir).read("movements")
    )
    return events_df.select(*_EVENT_SUMMARY_COLUMNS, "report_count")


def upsert_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the processed reports into the event table, and return each event's merge action."""
    dataset = Dataset(spark, data_dir)
    table = events.EventTable(Lake.temporary(spark))
    for source_name in ("movements", "processed_movements"):
        table.merge(dataset.read(source_name), merge_id=source_name)
    return table.read().select(*_EVENT_SUMMARY_COLUMNS, "merge_action")


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored daily summary before and after overwriting hours with processed data."""
    dataset = Dataset(spark, data_dir)
    movements = dataset.read("movements").withColumns(
        hour_partition_columns("actual_timestamp")
    )
    summary = DailySummary(Lake.temporary(spark))

    summary.rebuild(movements)
    before_df = materialize(
        summary.read().withColumnRenamed("record_count", "count_before")
    )
    summary.replace_hours(movements, dataset.read("processed_movements"))
    after_df = summary.read().withColumnRenamed("record_count", "count_after")

    combined_df = before_df.unionByName(after_df, allowMissingColumns=True).fillna(0)
    return combined_df.groupBy(*GROUP_COLUMNS).sum().toDF(*combined_df.columns)


def train_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's notices, and return each train's state: waiting, started, finished or cancelled."""
    return rebuild_lifecycles(
        Lake.temporary(spark), Dataset(spark, data_dir).read("feed_frames")
    )
