"""The processed zone: typed movements stored as Parquet in `dt=YYYY-MM-DD/hour=HH` partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railtally.schemas import (
    HOUR_COLUMNS,
    HOURLY_MOVEMENT_SCHEMA,
    MOVEMENT_SCHEMA,
    PROCESSED_MOVEMENT_SCHEMA,
    empty_dataframe,
)
from railtally.sources.hours import (
    HourPartition,
    list_hour_partition_dirs,
    with_hour_from_path,
)


@dataclass(frozen=True)
class ProcessedZone:
    """Reads and overwrites hour partitions of typed movements."""

    spark: SparkSession
    root: str

    def rows(self, hours: Sequence[HourPartition] | None = None) -> DataFrame:
        """Read `file_path`, the movement columns, `dt` and `hour` for `hours` (default: all)."""
        partition_dirs = list_hour_partition_dirs(self.spark, self.root, hours)
        if not partition_dirs:
            return with_hour_from_path(
                empty_dataframe(self.spark, PROCESSED_MOVEMENT_SCHEMA)
            )
        movements_df = self.spark.read.schema(MOVEMENT_SCHEMA).parquet(
            *partition_dirs, pathGlobFilter="*.parquet"
        )
        return with_hour_from_path(movements_df.select("_metadata.file_path", "*"))

    def replace_hours(self, movements_df: DataFrame) -> None:
        """Overwrite only the hour partitions present in `movements_df`.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        (
            movements_df.select(HOURLY_MOVEMENT_SCHEMA.names)
            .hint("rebalance", *HOUR_COLUMNS)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.root, mode="overwrite", partitionBy=list(HOUR_COLUMNS))
        )
