"""Backfill the movements table from the entire raw zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.times import (
    hour_partition_columns,
    is_outside_partition,
    partition_start,
)
from railtally.ingest.records import parse_movement_lines
from railtally.jobs.refresh import LOADED, SKIPPED, count_rows_per_hour
from railtally.schemas import HOUR_COLUMNS, MOVEMENT_FIELDS
from railtally.scratch import materialize
from railtally.sources.hours import collect_hour_partitions, is_in_hours
from railtally.sources.lake import Lake

_SOURCE_PARTITION_COLUMNS = ("folder_dt", "folder_hour")


def backfill(lake: Lake, raw_lines: DataFrame | None = None) -> DataFrame:
    """Overwrite every hour partition that has raw records, and return statistics per table partition.

    The hourly refresh rejects a raw partition containing records from another hour. This job moves
    them to the correct partition instead, and later refreshes leave them there. Records without a
    timestamp stay in their source partition. If given, `raw_lines` is used in place of the entire raw
    zone. The result depends only on the raw zone, so an interrupted job can simply be rerun.
    """
    started_at = datetime.now(timezone.utc)
    table = lake.movements
    lines = (lake.raw.lines() if raw_lines is None else raw_lines).select(
        "line_text", *HOUR_COLUMNS
    )
    routing_stats = materialize(
        _assign_target_partitions(lines, ["actual_timestamp"])
        .groupBy(*HOUR_COLUMNS, *_SOURCE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("moved").alias("moved_rows"),
            F.count_if(F.col("actual_timestamp").isNull()).alias("untimed_rows"),
        )
    )
    hours_to_reassign = collect_hour_partitions(
        _folders(routing_stats.filter(F.col("moved_rows") > 0))
    )
    lake.refiled.replace(
        _assign_target_partitions(
            lines.filter(is_in_hours(hours_to_reassign)), ["actual_timestamp"]
        ).filter("moved")
    )

    counts_before = materialize(count_rows_per_hour(table.read(), "rows_before"))
    table.replace(_assign_target_partitions(lines, MOVEMENT_FIELDS))
    lake.run_log.append(_build_run_records(routing_stats, started_at))

    write_stats = routing_stats.groupBy(*HOUR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("moved_rows", "untimed_rows"))
    )
    return (
        count_rows_per_hour(table.read().filter(F.col("dt").isNotNull()), "rows_after")
        .join(counts_before, list(HOUR_COLUMNS), "left")
        .join(write_stats, list(HOUR_COLUMNS), "left")
        .select(
            partition_start().alias("hour_start"),
            F.col("moved_rows").isNotNull().alias("replaced"),
            "rows_before",
            "rows_after",
            "moved_rows",
            "untimed_rows",
        )
        .fillna(0)
    )


def _assign_target_partitions(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each record's `fields`, raw line, source partition and target partition (`dt`, `hour`)."""
    actual_timestamp = F.col("actual_timestamp")
    lines_with_source = lines.withColumns(
        dict(zip(("line", *_SOURCE_PARTITION_COLUMNS), map(F.col, lines.columns)))
    )
    return (
        parse_movement_lines(lines_with_source, fields, keep_broken=False)
        .withColumnRenamed("line", "line_text")
        .withColumn("moved", is_outside_partition(actual_timestamp))
        .withColumns(
            hour_partition_columns(F.coalesce(actual_timestamp, partition_start()))
        )
        .filter(F.col("dt").isNotNull())
    )


def _folders(routing_stats: DataFrame) -> DataFrame:
    return routing_stats.select(*_SOURCE_PARTITION_COLUMNS).toDF(*HOUR_COLUMNS)


def _build_run_records(routing_stats: DataFrame, started_at: datetime) -> DataFrame:
    """Build a run log record for each partition read or written, so incremental refreshes don't reprocess it."""
    return (
        routing_stats.unionByName(
            _folders(routing_stats).withColumn("row_count", F.lit(0)),
            allowMissingColumns=True,
        )
        .groupBy(F.col("dt").alias("process_date"), F.col("hour").alias("process_hour"))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumns(
            {
                "run_id": F.xxhash64("process_date", "process_hour", F.lit(started_at)),
                "started_at": F.lit(started_at),
                "run_type": F.lit("backfill"),
                "outcome": F.when(F.col("row_count") > 0, LOADED).otherwise(SKIPPED),
            }
        )
    )
