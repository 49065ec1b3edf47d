"""Source freshness checks for the movements table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import all_not_null
from railtally.sources.catalog_table import CatalogTable


def check_source_freshness(
    movements: DataFrame,
    as_of: Sequence[datetime] = (),
    warn_after: timedelta = timedelta(hours=1),
    error_after: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return the latest event's age and freshness `status` at each `as_of` timestamp (default: now).

    The status is pass, warn or error. A table with no timestamped events is an error.
    """
    check_times = [F.lit(timestamp) for timestamp in as_of] or [F.current_timestamp()]
    age = F.col("age_seconds")
    return (
        movements.agg(F.max("actual_timestamp").alias("max_loaded_at"))
        .select(F.explode(F.array(*check_times)).alias("as_of"), "max_loaded_at")
        .withColumn(
            "age_seconds",
            (F.unix_micros("as_of") - F.unix_micros("max_loaded_at")) / 1e6,
        )
        .withColumn(
            "status",
            F.when(age <= warn_after.total_seconds(), "pass")
            .when(age <= error_after.total_seconds(), "warn")
            .otherwise("error"),
        )
    )


def read_latest_date_partition(table: CatalogTable) -> DataFrame:
    """Read the timestamped rows of the latest `dt` partition that has any; enough for a freshness check."""
    timestamped_rows = table.read().filter(all_not_null("actual_timestamp"))
    for dt in sorted(
        {partition["dt"] for partition in table.partitions()}, reverse=True
    ):
        if not (partition_rows := timestamped_rows.filter(F.col("dt") == dt)).isEmpty():
            return partition_rows
    return timestamped_rows.limit(0)
