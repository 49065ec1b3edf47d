"""Log of raw lines that a backfill has reassigned from their physical partition to the correct hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.schemas import HOUR_COLUMNS, string_schema
from railtally.sources.files import read_committed, write_atomic
from railtally.sources.hours import HourPartition, collect_hour_partitions, is_in_hours

_LINE_COLUMNS = ("line_text", *HOUR_COLUMNS)
_RELOCATION_SCHEMA = string_schema([*_LINE_COLUMNS, "folder_dt", "folder_hour"])


@dataclass(frozen=True)
class LineRelocationLog:
    """Stores relocations separately from the immutable raw files so that later refreshes can reapply them."""

    spark: SparkSession
    folder: str

    def replace(self, relocations_df: DataFrame) -> None:
        """Overwrite the log with `line_text`, its target (`dt`, `hour`) and source (`folder_dt`, `folder_hour`)."""
        write_atomic(relocations_df.select(_RELOCATION_SCHEMA.names), self.folder)

    def apply(
        self, lines_df: DataFrame, hours: Sequence[HourPartition] | None
    ) -> DataFrame:
        """Apply relocations for `hours` (all if None), removing lines moved out and adding lines moved in."""
        hour_filter = F.lit(True) if hours is None else is_in_hours(hours)
        relocations_df = read_committed(self.spark, self.folder, _RELOCATION_SCHEMA)
        moved_in_df = relocations_df.select(*_LINE_COLUMNS).filter(hour_filter)
        moved_out_df = (
            relocations_df.drop(*HOUR_COLUMNS).toDF(*_LINE_COLUMNS).filter(hour_filter)
        )
        lines_df = lines_df.select(*_LINE_COLUMNS)
        is_source_hour = is_in_hours(collect_hour_partitions(moved_out_df))
        remaining_df = lines_df.filter(is_source_hour).exceptAll(moved_out_df)
        return (
            lines_df.filter(~is_source_hour)
            .unionByName(remaining_df)
            .unionByName(moved_in_df)
        )
