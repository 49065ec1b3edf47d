"""Constants and column expressions for movement report fields. String comparisons are always exact."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.ordering import timestamp_desc_key, asc_nulls_last_key
from railtally.functions.times import seconds_between

# Valid values of variation_status and event_type.
ON_TIME, LATE, EARLY, OFF_ROUTE = STATUSES = ("ON TIME", "LATE", "EARLY", "OFF ROUTE")
ARRIVAL, DEPARTURE = EVENT_TYPES = ("ARRIVAL", "DEPARTURE")

# Reports that share this key are duplicates or corrections of the same event.
EVENT_KEY = ("train_id", "loc_stanox", "event_type", "planned_timestamp")

# Sentinel ID that the feed uses for all unidentified trains.
PLACEHOLDER_TRAIN_ID = "0000000000"


def has_status(*statuses: str) -> Column:
    """Return whether `variation_status` is in `statuses`, or null if the status is null."""
    return F.col("variation_status").isin(*statuses)


def is_flagged(column: str) -> Column:
    """Return whether a flag column equals the string `true`. The result is never null."""
    return F.col(column).eqNullSafe("true")


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def all_non_empty(*columns: str) -> Column:
    """Return whether no string column is null or empty. The feed uses both for missing values."""
    return reduce(
        operator.and_, (F.col(name) != "" for name in columns), all_not_null(*columns)
    )


def is_valid_train_id(column: str = "train_id") -> Column:
    """Return whether the column holds a non-empty train ID other than the placeholder."""
    return all_non_empty(column) & (F.col(column) != PLACEHOLDER_TRAIN_ID)


def delay_seconds() -> Column:
    """Return the delay against the working timetable in whole seconds, negative when early."""
    return seconds_between("planned_timestamp", "actual_timestamp")


def is_delayed_by(min_delay: timedelta) -> Column:
    """Return whether the actual timestamp is at least `min_delay` after the planned timestamp."""
    return F.col("actual_timestamp") >= F.col("planned_timestamp") + F.lit(min_delay)


def minutes_to_next_report() -> Column:
    """Return the scheduled minutes until the next report, or null unless the field is 1 to 4 digits."""
    run_time = F.col("next_report_run_time")
    return F.when(run_time.rlike(r"\A\d{1,4}\z"), run_time.try_cast("long"))


def report_rank() -> Column:
    """Return an ascending sort key for an event's reports: corrections first, then latest time, then status."""
    return F.struct(
        (~is_flagged("correction_ind")).alias("uncorrected"),
        timestamp_desc_key("actual_timestamp").alias("time"),
        asc_nulls_last_key("variation_status").alias("status"),
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)
