"""Timestamp parsing, formatting and hourly partitioning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"
HOUR = timedelta(hours=1)

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_MINUTE_PREFIX_LENGTH = len("YYYY-MM-DD HH:MM")


def from_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 digits of epoch milliseconds into a timestamp. Return null for any other input."""
    return F.when(
        text.rlike(r"\A\d{1,13}\z"), F.timestamp_millis(text.try_cast("long"))
    )


def from_iso_text(text: Column) -> Column:
    """Parse an ISO datetime string, assuming UTC if it has no offset. Return null if it is invalid.

    Spark's cast alone is too lenient: it parses "12:30" as a time on the current date. It also
    requires seconds before an offset, so they are inserted where missing.
    """
    seconds_pos = _MINUTE_PREFIX_LENGTH + 1
    with_seconds = F.when(F.substring(text, seconds_pos, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), seconds_pos, 0)
    )
    is_iso = text.rlike(rf"\A{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}?\z")
    return F.when(is_iso, with_seconds.try_cast("timestamp"))


def has_offset(iso_text: Column) -> Column:
    """Return whether an ISO datetime string includes a UTC offset."""
    return iso_text.rlike(rf"\A{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z")


def matches_timezone(
    iso_text: Column, timestamp: Column, timezone: str = LONDON
) -> Column:
    """Return whether the local time in `iso_text` matches `timestamp` in `timezone`, to the minute."""
    minute_prefix = F.replace(
        F.substring(iso_text, 1, _MINUTE_PREFIX_LENGTH), F.lit("T"), F.lit(" ")
    )
    return minute_prefix == F.date_format(
        to_local_timestamp(timestamp, timezone), "yyyy-MM-dd HH:mm"
    )


def to_local_timestamp(timestamp: Column | str, timezone: str = LONDON) -> Column:
    """Convert a UTC timestamp to `timezone`, for extracting the local date, weekday or hour."""
    return F.from_utc_timestamp(timestamp, timezone)


def format_local_timestamp(timestamp: Column, timezone: str = LONDON) -> Column:
    """Text like `2025-07-01 13:00:00+01:00`, with six fraction digits unless they are zero.

    `date_format` can only print the session's offset, so the zone's is taken from the clock
    difference. It is what tells the two passes of the repeated autumn hour apart.
    """
    local_timestamp = to_local_timestamp(timestamp, timezone)
    formatted = F.replace(
        F.date_format(local_timestamp, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(".000000")
    )
    offset_seconds = seconds_between(timestamp, local_timestamp)
    sign = F.when(offset_seconds < 0, "-").otherwise("+")
    return F.concat(
        formatted,
        sign,
        F.date_format(F.timestamp_seconds(F.abs(offset_seconds)), "HH:mm"),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket of length `interval`."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, int(interval.total_seconds()))
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket_start(timestamp, HOUR)


def hour_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the partition columns from a timestamp: `dt` as YYYY-MM-DD and `hour` as two digits."""
    return {
        "dt": F.date_format(timestamp, "yyyy-MM-dd"),
        "hour": F.date_format(timestamp, "HH"),
    }


def partition_start() -> Column:
    """Return the start timestamp of a row's `dt`/`hour` partition, or null if the values are invalid."""
    return F.concat("dt", F.lit(" "), "hour", F.lit(":00:00")).try_cast("timestamp")


def partition_id() -> Column:
    """Format a row's `dt` and `hour` as YYYYMMDDHH."""
    return F.concat(F.replace("dt", F.lit("-")), "hour")


def is_outside_partition(timestamp: Column) -> Column:
    """Return whether a timestamp is outside its row's `dt`/`hour` partition. False for null timestamps."""
    return timestamp.isNotNull() & ~hour_start(timestamp).eqNullSafe(partition_start())
