"""The raw zone: append-only NDJSON files in `dt=YYYY-MM-DD/hour=HH` partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import storage
from railtally.functions.json_text import is_blank
from railtally.schemas import (
    HOUR_COLUMNS,
    RAW_LINE_SCHEMA,
    empty_dataframe,
    string_schema,
)
from railtally.sources.files import file_stream_reader
from railtally.sources.hours import (
    HOUR_PARTITION_GLOB,
    HourPartition,
    list_hour_partition_dirs,
    with_hour_from_path,
)

_NDJSON_OPTIONS = {"pathGlobFilter": "*.json", "lineSep": "\n"}

# Manifest table that lists the source files compacted into an edition.
SOURCES = "sources"
SOURCE_FILE_SCHEMA = string_schema([*HOUR_COLUMNS, "file_name"])


@dataclass(frozen=True)
class RawZone:
    """Reads and appends raw lines: `file_path`, `landed_at`, `line_text`, `dt` and `hour`.

    `compacted_root` holds the compaction outputs ("editions"), which copy whole partitions into a few large files.
    """

    spark: SparkSession
    root: str
    compacted_root: str

    def lines(self, hours: Sequence[HourPartition] | None = None) -> DataFrame:
        """Read the non-blank lines for `hours` (default: all). Missing partitions are treated as empty.

        A compacted partition is read from its latest edition, with `landed_at` set to the Unix epoch,
        plus any files that arrived after compaction.
        """
        markers = [
            marker_path.rsplit("/", 1)
            for marker_dir in list_hour_partition_dirs(
                self.spark, f"{self.compacted_root}/in_use", hours
            )
            for marker_path in storage.glob(self.spark, f"{marker_dir}/edition-*")
        ]
        latest_editions = {
            HourPartition.of_folder(marker_dir): edition
            for marker_dir, edition in markers
        }
        raw_dirs = list_hour_partition_dirs(self.spark, self.root, hours)
        uncompacted_df = read_ndjson(
            self.spark,
            [
                path
                for path in raw_dirs
                if HourPartition.of_folder(path) not in latest_editions
            ],
        )
        if not latest_editions:
            return uncompacted_df
        compacted_dirs = [
            f"{self.compacted_root}/{edition}/{hour.folder}"
            for hour, edition in latest_editions.items()
        ]
        compacted_df = read_ndjson(self.spark, compacted_dirs).withColumn(
            "landed_at", F.timestamp_seconds(F.lit(0))
        )
        late_arrivals_df = self._lines_outside(
            {edition for _, edition in markers}, list(latest_editions)
        )
        return uncompacted_df.unionByName(compacted_df).unionByName(late_arrivals_df)

    def use_edition(self, edition: str, hours: Sequence[HourPartition]) -> None:
        """Switch reads of `hours` to a compacted edition. Edition names must sort chronologically."""
        for hour in hours:
            storage.write_text(
                self.spark, f"{self.compacted_root}/in_use/{hour.folder}/{edition}"
            )

    def last_changes(self) -> dict[HourPartition, int]:
        """Return when each partition last received a file, in epoch milliseconds, without listing data files.

        `append` touches a marker file for each partition it writes. Files from other writers are
        detected by the directory's modification time, on storage that tracks it.
        """
        marker_mtimes = storage.get_modification_times(
            self.spark, f"{self.root}/_landed/{HOUR_PARTITION_GLOB}"
        )
        marker_mtime_by_hour = {
            HourPartition.of_folder(path): mtime_ms
            for path, mtime_ms in marker_mtimes.items()
        }
        dir_mtimes = storage.get_modification_times(
            self.spark, f"{self.root}/{HOUR_PARTITION_GLOB}"
        )
        dir_mtime_by_hour = {
            HourPartition.of_folder(path): mtime_ms
            for path, mtime_ms in dir_mtimes.items()
        }
        return {
            hour: max(mtime_ms, marker_mtime_by_hour.get(hour, 0))
            for hour, mtime_ms in dir_mtime_by_hour.items()
        }

    def line_stream(self) -> DataFrame:
        """Stream non-blank lines as files arrive, in both existing and new partitions."""
        reader = file_stream_reader(self.spark).options(**_NDJSON_OPTIONS)
        return _as_raw_lines(reader.text(f"{self.root}/{HOUR_PARTITION_GLOB}"))

    def files(self, hours: Sequence[HourPartition] | None = None) -> DataFrame:
        """Return one metadata row per file, without `line_text`. Files are listed but not opened."""
        partition_dirs = list_hour_partition_dirs(self.spark, self.root, hours)
        if not partition_dirs:
            return self.lines([]).drop("line_text")
        files_df = self.spark.read.load(
            partition_dirs, format="binaryFile", pathGlobFilter="*.json"
        )
        return with_hour_from_path(
            files_df.select("path", "modificationTime").toDF("file_path", "landed_at")
        )

    def append(
        self, lines_df: DataFrame, batch: str, prefix: Column | None = None
    ) -> int:
        """Append `line_text`, `dt`, `hour` rows as new files and return the number of files published.

        Each partition gets one file, or a few large ones at high volume. Passing a file name `prefix`
        skips the rebalance, so the caller controls partitioning. Files are staged and committed
        before being renamed into their partitions, so readers never see output from a failed task.
        The call is idempotent: retrying with the same `batch` key only completes pending renames.
        """
        if prefix is None:
            lines_df = lines_df.hint("rebalance", *HOUR_COLUMNS)
            prefix = F.lit("batch")
        staging_dir = f"{self.root}/_staging/{batch}"
        if not storage.list_committed_dirs(self.spark, staging_dir):
            with storage.sealed_attempt(self.spark, staging_dir) as attempt_dir:
                write_lines(lines_df, attempt_dir, prefix)
        [committed_dir] = storage.list_committed_dirs(self.spark, staging_dir)
        num_files = publish_lines(self.spark, committed_dir, self.root)
        hours = {
            _parse_staged_path(path)[0]
            for path in storage.glob(self.spark, f"{committed_dir}/destination=*")
        }
        storage.touch_files(
            self.spark, [f"{self.root}/_landed/{hour.folder}" for hour in hours]
        )
        return num_files

    def _lines_outside(
        self, editions: set[str], hours: Sequence[HourPartition]
    ) -> DataFrame:
        """Read lines from uncompacted files. Each partition's scan skips files older than its earliest such file."""
        manifest_paths = (
            f"{self.compacted_root}/{edition}/{SOURCES}" for edition in editions
        )
        manifest_df = self.spark.read.schema(SOURCE_FILE_SCHEMA).parquet(
            *manifest_paths
        )

        def exclude_compacted(df: DataFrame) -> DataFrame:
            return (
                df.select("*", file_name())
                .join(manifest_df, SOURCE_FILE_SCHEMA.names, "left_anti")
                .drop("file_name")
            )

        cutoff_col = F.timestamp_add("SECOND", F.lit(-1), F.min("landed_at"))
        cutoffs_df = (
            exclude_compacted(self.files(hours))
            .groupBy(*HOUR_COLUMNS)
            .agg(cutoff_col.cast("string"))
        )
        partition_dfs = (
            read_ndjson(
                self.spark,
                [f"{self.root}/{HourPartition(dt, hour).folder}"],
                modifiedAfter=cutoff,
            )
            for dt, hour, cutoff in cutoffs_df.collect()
        )
        return exclude_compacted(
            reduce(DataFrame.unionByName, partition_dfs, read_ndjson(self.spark, []))
        )


def file_name() -> Column:
    """Extract the file name from the `file_path` column."""
    return F.substring_index("file_path", "/", -1).alias("file_name")


def read_ndjson(
    spark: SparkSession, partition_dirs: Sequence[str], **options: str
) -> DataFrame:
    """Read the non-blank raw lines from the given hour partition directories."""
    if not partition_dirs:
        return with_hour_from_path(empty_dataframe(spark, RAW_LINE_SCHEMA))
    return _as_raw_lines(
        spark.read.options(**_NDJSON_OPTIONS, **options).text(list(partition_dirs))
    )


def write_lines(lines_df: DataFrame, staging_dir: str, prefix: Column | str) -> None:
    """Write `line_text` to a new staging directory in the layout that `publish_lines` expects.

    Published file names start with `prefix`. Each file holds rows for a single hour and prefix.
    """
    destination = F.concat_ws("_", *HOUR_COLUMNS, F.lit(prefix)).alias("destination")
    lines_df.select("line_text", destination).write.partitionBy("destination").text(
        staging_dir
    )


def publish_lines(spark: SparkSession, staging_dir: str, root: str) -> int:
    """Move each file staged by `write_lines` to a unique `.json` path in its hour partition under `root`."""
    target_paths = {}
    for path in storage.glob(spark, f"{staging_dir}/destination=*/part-*"):
        hour, prefix = _parse_staged_path(path.rpartition("/")[0])
        target_paths[path] = f"{root}/{hour.folder}/{prefix}-{uuid4().hex}.json"
    storage.publish_files(spark, target_paths)
    return len(target_paths)


def _parse_staged_path(partition_dir: str) -> tuple[HourPartition, str]:
    dt, hour, prefix = partition_dir.rpartition("destination=")[2].split("_", 2)
    return HourPartition(dt, hour), prefix


def _as_raw_lines(text: DataFrame) -> DataFrame:
    lines_df = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line_text"),
    )
    return with_hour_from_path(lines_df.filter(~is_blank(F.col("line_text"))))
