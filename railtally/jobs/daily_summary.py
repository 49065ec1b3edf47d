"""Materialized movement counts per day, company and status, updated as hour partitions are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from railtally.functions.reports import all_not_null
from railtally.functions.times import hour_partition_columns
from railtally.schemas import BIGINT, STRING, build_schema
from railtally.sources.hours import collect_hour_partitions, is_in_hours
from railtally.sources.lake import Lake

GROUP_COLUMNS = ("actual_date", "toc_id", "variation_status")

_SUMMARY_SCHEMA = build_schema(
    toc_id=STRING, variation_status=STRING, record_count=BIGINT, actual_date=DateType()
)
_INPUT_COLUMNS = ("actual_timestamp", "toc_id", "variation_status")


class DailySummary:
    """The `daily_summary` table, partitioned by date."""

    def __init__(self, lake: Lake) -> None:
        self._table = lake.table("daily_summary", _SUMMARY_SCHEMA, "actual_date")

    def rebuild(self, movements: DataFrame) -> None:
        """Recompute the counts for every date present in `movements`."""
        self._table.replace(
            movements.filter(all_not_null("actual_timestamp"))
            .withColumn("actual_date", F.to_date("actual_timestamp"))
            .groupBy(*GROUP_COLUMNS)
            .agg(F.count("*").alias("record_count"))
        )

    def replace_hours(self, movements: DataFrame, replacements: DataFrame) -> None:
        """Recompute only the dates on which `replacements` overwrite an hour partition.

        `movements` is the table including `dt` and `hour`, so partition pruning skips other dates.
        It may be passed before or after the hours are loaded. The operation is idempotent.
        """
        valid_replacements = replacements.filter(all_not_null("actual_timestamp"))
        hours = collect_hour_partitions(
            valid_replacements.withColumns(hour_partition_columns("actual_timestamp"))
        )
        is_affected_date = F.col("dt").isin(sorted({hour.dt for hour in hours}))
        unchanged = movements.filter(is_affected_date & ~is_in_hours(hours))
        self.rebuild(
            unchanged.select(*_INPUT_COLUMNS).unionByName(
                valid_replacements.select(*_INPUT_COLUMNS)
            )
        )

    def read(self) -> DataFrame:
        """Return `actual_date`, `toc_id`, `variation_status` and `record_count`."""
        return self._table.read().select(*GROUP_COLUMNS, "record_count")
