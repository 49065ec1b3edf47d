"""Compact the small files in raw hour partitions into fewer, larger files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.schemas import HOUR_COLUMNS
from railtally.scratch import materialize
from railtally.sources.hours import list_hour_partition_dirs, collect_hour_partitions
from railtally.sources.lake import Lake
from railtally.sources.raw_zone import (
    SOURCES,
    file_name,
    publish_lines,
    read_ndjson,
    write_lines,
)

TARGET_FILE_BYTES = 128_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted files don't contain the same lines as the source files."""


def compact_hours(
    lake: Lake, raw_lines: DataFrame, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact entire raw hour partitions into files of about `file_bytes`, and return statistics for each.

    Each compaction writes a new version (edition) in the same `dt` and `hour` layout, with a manifest
    of its source files. The raw zone switches to it only after validation, and the source files are
    never modified, so an interruption at any point cannot lose or duplicate data.
    """
    spark = lake.spark
    edition_name = f"edition-{time.time_ns()}"
    edition_path = f"{lake.raw.compacted_root}/{edition_name}"
    source_files = materialize(_compute_file_stats(raw_lines))
    stats_before = _compute_hour_stats(source_files, "files_before")
    write_lines(
        _repartition_by_file_size(raw_lines, stats_before, file_bytes),
        f"{edition_path}/_staging",
        "compacted",
    )
    publish_lines(spark, f"{edition_path}/_staging", edition_path)
    source_files.select(*HOUR_COLUMNS, file_name()).write.parquet(
        f"{edition_path}/{SOURCES}"
    )

    stats_after = _compute_hour_stats(
        _compute_file_stats(
            read_ndjson(spark, list_hour_partition_dirs(spark, edition_path))
        ),
        "files_after",
    )
    report = materialize(
        stats_before.join(stats_after, stats_after.drop("files_after").columns, "full")
    )
    if unmatched := report.filter(
        "files_before IS NULL OR files_after IS NULL"
    ).first():
        raise CompactionError(f"hour {unmatched.hour} of {unmatched.dt} has changed")
    lake.raw.use_edition(edition_name, collect_hour_partitions(report))
    return report.select(
        *HOUR_COLUMNS, "files_before", "files_after", "line_count", "line_bytes"
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*HOUR_COLUMNS, "file_path").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text")).alias("line_bytes"),
        F.bit_xor(F.xxhash64("line_text")).alias("checksum"),
    )


def _compute_hour_stats(file_stats: DataFrame, file_count_column: str) -> DataFrame:
    return file_stats.groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias(file_count_column),
        F.sum("line_count").alias("line_count"),
        F.sum("line_bytes").alias("line_bytes"),
        F.bit_xor("checksum").alias("checksum"),
    )


def _repartition_by_file_size(
    lines: DataFrame, hours: DataFrame, file_bytes: int
) -> DataFrame:
    """Repartition each hour's lines across as many tasks as it needs output files.

    Row IDs are assigned at the scan, where row order is stable across task retries. Salting by
    row ID rather than by content distributes even duplicate lines across tasks.
    """
    target_file_count = F.ceil(F.col("line_bytes") / file_bytes).alias("files")
    file_counts = materialize(hours.select(*HOUR_COLUMNS, target_file_count))
    num_partitions = file_counts.agg(F.sum("files")).first()[0] or 1
    return (
        lines.withColumn("number", F.monotonically_increasing_id())
        .join(file_counts, list(HOUR_COLUMNS))
        .repartition(
            num_partitions, *HOUR_COLUMNS, F.pmod(F.xxhash64("number"), "files")
        )
    )
