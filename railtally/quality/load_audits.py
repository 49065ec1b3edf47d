"""Audits of load completeness between the raw zone and the movements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.reports import all_not_null
from railtally.functions.times import HOUR, hour_start
from railtally.ingest.records import parse_movement_lines
from railtally.schemas import HOUR_COLUMNS

RECONCILIATION_KEY = (
    "actual_timestamp",
    "train_id",
    "event_type",
    "loc_stanox",
    "variation_status",
    "toc_id",
)


def find_stale_hours(raw_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Find raw hourly partitions that were never refreshed or received lines after their last refresh."""
    last_runs = runs.groupBy(
        F.col("process_date").alias("dt"), F.col("process_hour").alias("hour")
    ).agg(F.max("started_at").alias("last_run_at"))
    is_pending = F.col("last_run_at").isNull() | (
        F.col("landed_at") > F.col("last_run_at")
    )
    return (
        raw_lines.groupBy(*HOUR_COLUMNS, "file_path", "landed_at")
        .count()
        .join(last_runs, list(HOUR_COLUMNS), "left")
        .groupBy(*HOUR_COLUMNS, "last_run_at")
        .agg(
            F.sum("count").alias("total_lines"),
            F.sum(F.when(is_pending, F.col("count"))).alias("pending_lines"),
            F.count_distinct(F.when(is_pending, F.col("file_path"))).alias(
                "pending_files"
            ),
            F.min(F.when(is_pending, F.col("landed_at"))).alias("pending_since"),
        )
        .filter(F.col("pending_lines") > 0)
    )


def reconcile(raw_lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Count matched, raw-only and table-only records per event hour.

    Both sides are unioned and aggregated instead of joined, so duplicate keys are matched one to
    one and cannot cause join fan-out.
    """
    raw_keys = parse_movement_lines(
        raw_lines.select("line_text"), RECONCILIATION_KEY, keep_broken=False
    )
    table_keys = movements.select(*RECONCILIATION_KEY)
    matched_count = F.least("raw_rows", "table_rows")
    return (
        raw_keys.withColumn("is_raw", F.lit(True))
        .unionByName(table_keys.withColumn("is_raw", F.lit(False)))
        .filter(all_not_null("actual_timestamp"))
        .groupBy(*RECONCILIATION_KEY)
        .agg(
            F.count_if("is_raw").alias("raw_rows"),
            F.count_if(~F.col("is_raw")).alias("table_rows"),
        )
        .groupBy(hour_start("actual_timestamp").alias("hour_start"))
        .agg(
            F.sum(matched_count).alias("matched_rows"),
            F.sum(F.col("raw_rows") - matched_count).alias("raw_only_rows"),
            F.sum(F.col("table_rows") - matched_count).alias("table_only_rows"),
            F.bool_and(F.col("raw_rows") == F.col("table_rows")).alias("in_sync"),
        )
    )


def missing_hours(movements: DataFrame) -> DataFrame:
    """Find gaps of consecutive empty hours, with the row counts of the hours before and after each.

    The window is unpartitioned, but processes only one row per hour: under 9,000 rows per year.
    """
    hour_window = Window.orderBy("hour_start")
    return (
        movements.filter(all_not_null("actual_timestamp"))
        .groupBy(hour_start("actual_timestamp").alias("hour_start"))
        .agg(F.count("*").alias("rows_before"))
        .withColumns(
            {
                "gap_start": F.col("hour_start") + F.lit(HOUR),
                "gap_end": F.lead("hour_start").over(hour_window),
                "rows_after": F.lead("rows_before").over(hour_window),
            }
        )
        .withColumn("missing_hours", F.timestamp_diff("HOUR", "gap_start", "gap_end"))
        .filter(F.col("missing_hours") > 0)
        .select("gap_start", "gap_end", "missing_hours", "rows_before", "rows_after")
    )
