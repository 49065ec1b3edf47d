"""Metrics for the overview dashboard, computed from the fact table using statuses as reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    EARLY,
    LATE,
    OFF_ROUTE,
    ON_TIME,
    has_status,
    percent,
)
from railtally.reporting.fact import Fact

_COUNT_COLUMNS = {
    LATE: "late_count",
    ON_TIME: "on_time_count",
    EARLY: "early_count",
    OFF_ROUTE: "off_route_count",
}
FILTER_COLUMNS = ("actual_date", "company_name", "event_type", "event_source")


def status_counts(*statuses: str) -> list[Column]:
    """Return aggregate expressions for `record_count` and a count per given status (default: all four)."""
    return [
        F.count("*").alias("record_count"),
        *(
            F.count_if(has_status(s)).alias(_COUNT_COLUMNS[s])
            for s in statuses or _COUNT_COLUMNS
        ),
    ]


def with_pct_on_time(counts: DataFrame) -> DataFrame:
    """Add `pct_on_time`: on-time records as a percentage of all records, regardless of status."""
    return counts.withColumn("pct_on_time", percent("on_time_count", "record_count"))


def punctuality(fact: Fact, *group_columns: str) -> DataFrame:
    """Compute the record count, status counts and on-time percentage, overall or per group."""
    return with_pct_on_time(fact.aggregate(group_columns, status_counts()))


def count_records_by(fact: Fact, *group_columns: str) -> DataFrame:
    """Count records grouped by the given columns."""
    return fact.aggregate(group_columns, [F.count("*").alias("record_count")])


def status_time_series(fact: Fact, grain: str = "hour") -> DataFrame:
    """Count records per period and status. `grain` is any unit supported by `date_trunc`."""
    fact_with_period = fact.with_columns(
        period_start=F.date_trunc(grain, "actual_timestamp")
    )
    return count_records_by(fact_with_period, "period_start", "variation_status")


def hourly_status_counts(fact: Fact, status: str = LATE) -> DataFrame:
    """Count records with the given status per UTC date and hour."""
    return status_time_series(fact.filter(has_status(status))).select(
        F.to_date("period_start").alias("actual_date"),
        F.date_format("period_start", "HH:mm:ss").alias("actual_hour"),
        "variation_status",
        "record_count",
    )


def punctuality_cube(fact: Fact) -> DataFrame:
    """Compute the measures for every subset of filter columns; `rolled_up` is a bitmask of the omitted ones.

    The cube expands its input 16 times, so records are pre-aggregated to the finest grain first.
    """
    base_counts = fact.dated().aggregate(FILTER_COLUMNS, status_counts())
    measures = base_counts.drop(*FILTER_COLUMNS).columns
    cube = base_counts.cube(*FILTER_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return with_pct_on_time(cube.select("rolled_up", *FILTER_COLUMNS, *measures))


def train_status_history(fact: Fact) -> DataFrame:
    """Collect the reported statuses per train and company into a sorted array, keeping duplicates and nulls.

    Only one count per status is shuffled and collected; the array is expanded in the last step.
    Use `count_records_by` on the same three columns if a train's array would be too large for one row.
    """
    counts = fact.rows().groupBy("train_id", "company_name", "variation_status").count()
    sorted_counts = F.sort_array(F.collect_list(F.struct("variation_status", "count")))
    status_arrays = F.transform(
        sorted_counts,
        lambda x: F.array_repeat(x["variation_status"], x["count"].cast("int")),
    )
    return counts.groupBy("train_id", "company_name").agg(
        F.flatten(status_arrays).alias("variation_statuses")
    )
