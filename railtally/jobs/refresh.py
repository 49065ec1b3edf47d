"""Hourly refresh: transform raw hour partitions, validate them, and load them into the movements table.

Each step processes any number of partitions in one Spark job, so catching up on a month
takes no more jobs than refreshing a single hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.times import is_outside_partition, partition_id
from railtally.ingest.records import parse_movement_lines
from railtally.schemas import HOUR_COLUMNS, REFRESH_REQUEST_SCHEMA
from railtally.scratch import materialize
from railtally.sources.catalog_table import CatalogTable
from railtally.sources.hours import HourPartition, collect_hour_partitions, is_in_hours
from railtally.sources.lake import Lake

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"


def transform_hours(lake: Lake, hours: Sequence[HourPartition] | None = None) -> None:
    """Parse the given raw partitions (default: all) into the processed zone, skipping empty ones."""
    lake.processed.replace_hours(
        parse_movement_lines(lake.filed_lines(hours), keep_broken=True)
    )


def compute_load_statistics(processed: DataFrame) -> DataFrame:
    """Return `input_files`, `input_rows` and `stray_rows` (timestamp in another hour) per processed partition."""
    file_stats = processed.groupBy(*HOUR_COLUMNS, "file_path").agg(
        *_row_count_aggregates()
    )
    return file_stats.groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias("input_files"),
        F.sum("input_rows").alias("input_rows"),
        F.sum("stray_rows").alias("stray_rows"),
    )


def load_hours(processed: DataFrame, table: CatalogTable) -> DataFrame:
    """Overwrite each table partition present in `processed`, and return load statistics for each.

    A partition with a row from another hour is rejected before any write, and keeps its existing rows.
    """
    load_stats = materialize(
        compute_load_statistics(processed).withColumn("outcome", _run_outcome())
    )
    is_input_hour = is_in_hours(collect_hour_partitions(load_stats))
    counts_before = materialize(
        count_rows_per_hour(table.read().filter(is_input_hour), "rows_before")
    )

    is_loaded = F.col("outcome") == LOADED
    table.replace(
        processed.filter(
            is_in_hours(collect_hour_partitions(load_stats.filter(is_loaded)))
        )
    )

    counts_after = count_rows_per_hour(table.read().filter(is_input_hour), "rows_after")
    return (
        load_stats.join(counts_before, list(HOUR_COLUMNS), "left")
        .join(counts_after, list(HOUR_COLUMNS), "left")
        .select(
            partition_id().alias("partition_id"),
            "outcome",
            "input_files",
            "input_rows",
            F.when(is_loaded, F.col("input_rows")).alias("output_rows"),
            "rows_before",
            "rows_after",
        )
        .fillna(0)
    )


def refresh_hours(
    lake: Lake, hours: Sequence[HourPartition], run_type: str = "scheduled"
) -> DataFrame:
    """Refresh the given partitions from the raw files landed so far; see `apply_refresh_requests`.

    Records that a backfill has moved to their correct partition stay there.
    """
    started_at = F.lit(datetime.now(timezone.utc))
    hours_array = F.lit([list(hour) for hour in sorted(set(hours))]).cast(
        "array<array<string>>"
    )
    requests = lake.spark.tvf.explode(hours_array).select(
        F.xxhash64("col", started_at).alias("run_id"),
        F.col("col")[0].alias("process_date"),
        F.col("col")[1].alias("process_hour"),
        started_at.alias("started_at"),
        F.lit(run_type).alias("run_type"),
    )
    return apply_refresh_requests(
        lake, requests, lake.filed_lines(hours).withColumn("landed_at", started_at)
    )


def refresh_stale_hours(lake: Lake) -> DataFrame:
    """Refresh every partition with new files since its last run, without listing files in other partitions."""
    last_start_millis = F.unix_millis(F.max("started_at"))
    runs = (
        lake.run_log.read()
        .groupBy("process_date", "process_hour")
        .agg(last_start_millis)
    )
    last_run_times = {
        HourPartition(dt, hour): millis for dt, hour, millis in runs.collect()
    }
    modified_times = lake.raw.last_changes()
    return refresh_hours(
        lake,
        [
            hour
            for hour in modified_times
            if modified_times[hour] >= last_run_times.get(hour, 0)
        ],
    )


def apply_refresh_requests(
    lake: Lake, requests: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Apply refresh requests as if they ran sequentially, then log and return each outcome.

    A run reads the lines that had landed in its partition by its start time. It is skipped if there
    are none, and rejected if any has a timestamp in another hour. Otherwise it overwrites the processed
    partition and reloads the table partition from it. Since each run overwrites all earlier output,
    only the latest successful run for each partition needs to write.
    """
    hourly_requests = requests.withColumns(
        {"dt": F.col("process_date"), "hour": F.col("process_hour")}
    )
    lines = raw_lines.filter(
        is_in_hours(collect_hour_partitions(hourly_requests))
    ).drop("file_path")
    runs = materialize(
        _compute_run_outcomes(
            hourly_requests,
            parse_movement_lines(lines, ["actual_timestamp"], keep_broken=True),
        )
    )

    loaded_runs = runs.filter(F.col("outcome") == LOADED)
    latest_loaded_runs = loaded_runs.groupBy(*HOUR_COLUMNS).agg(
        F.max("started_at").alias("started_at")
    )
    visible_lines = lines.join(latest_loaded_runs, list(HOUR_COLUMNS)).filter(
        _landed_by_run_start()
    )
    lake.processed.replace_hours(parse_movement_lines(visible_lines, keep_broken=True))
    lake.movements.replace(
        lake.processed.rows(collect_hour_partitions(loaded_runs)), rebalance=False
    )

    lake.run_log.append(runs)
    return runs.drop(*HOUR_COLUMNS)


def count_rows_per_hour(movements: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per `dt` and `hour` as `count_column`."""
    return movements.groupBy(*HOUR_COLUMNS).agg(F.count("*").alias(count_column))


def _compute_run_outcomes(requests: DataFrame, records: DataFrame) -> DataFrame:
    landing_counts = records.groupBy(*HOUR_COLUMNS, "landed_at").agg(
        *_row_count_aggregates()
    )
    visible_row_aggs = [
        F.sum(F.when(_landed_by_run_start(), F.col(name)).otherwise(0)).alias(name)
        for name in ("input_rows", "stray_rows")
    ]
    run_columns = [*REFRESH_REQUEST_SCHEMA.names, *HOUR_COLUMNS]
    return (
        requests.join(landing_counts, list(HOUR_COLUMNS), "left")
        .groupBy(run_columns)
        .agg(*visible_row_aggs)
        .select(
            *run_columns,
            _run_outcome().alias("outcome"),
            F.col("input_rows").alias("row_count"),
        )
    )


def _landed_by_run_start() -> Column:
    return F.col("landed_at") <= F.col("started_at")


def _row_count_aggregates() -> list[Column]:
    is_in_wrong_partition = is_outside_partition(F.col("actual_timestamp"))
    return [
        F.count("*").alias("input_rows"),
        F.count_if(is_in_wrong_partition).alias("stray_rows"),
    ]


def _run_outcome() -> Column:
    return (
        F.when(F.col("input_rows") == 0, SKIPPED)
        .when(F.col("stray_rows") > 0, REJECTED)
        .otherwise(LOADED)
    )
