"""Tests for timestamp parsing and formatting. The malformed values are synthetic."""

from __future__ import annotations

from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railtally.functions import times
from tests.support import utc_time, evaluate_column_function, minutes

LONDON_TEXT = {
    "1705320000000": "2024-01-15 12:00:00+00:00",
    "1711846799000": "2024-03-31 00:59:59+00:00",
    "1711846800000": "2024-03-31 02:00:00+01:00",
    "1719835200123": "2024-07-01 13:00:00.123000+01:00",
    "1719876600000": "2024-07-02 00:30:00+01:00",
    "1729989000000": "2024-10-27 01:30:00+01:00",
    "1729992600000": "2024-10-27 01:30:00+00:00",
}


def test_london_formatting_handles_both_dst_transitions(spark):
    formatted = evaluate_column_function(
        spark,
        LONDON_TEXT,
        lambda c: times.format_local_timestamp(times.from_epoch_millis(c)),
    )
    assert formatted == list(LONDON_TEXT.values())


def test_from_epoch_millis_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "1e3",
        "1" * 14,
        "9" * 20,
        "١٢٣",
        "None",
    ]
    assert set(evaluate_column_function(spark, inputs, times.from_epoch_millis)) == {
        None
    }


def test_from_iso_text_parses_supported_formats(spark):
    inputs = [
        "2025-07-01 12:30:00",
        "2025-07-01T12:30:00Z",
        "2025-07-01T12:30",
        "2025-07-01T12:30Z",
        "2025-07-01 13:30+01:00",
        "2025-07-01 13:30:00+01",
        "2025-07-01 18:00:00+0530",
        "2025-07-01 08:30:00.000-04:00",
        "2025-07-01 12:30:00.000000999",
    ]
    assert set(evaluate_column_function(spark, inputs, times.from_iso_text)) == {
        utc_time("12:30")
    }


def test_from_iso_text_returns_null_for_invalid_input(spark):
    inputs = [None, "", "None", "now", "2025", "12:30", "2025-07-01", "1751373000000"]
    inputs += ["2025-7-1 12:30:00", " 2025-07-01 12:30:00", "2025-07-01 12:30:00\n"]
    inputs += ["2025-02-30 12:30:00", "2025-07-01 24:00:00", "2025-07-01 12:30:60"]
    inputs += [
        "0000-01-01 00:00:00",
        "2025-07-01 12:30:00 Europe/Paris",
        "2025-07-01 12:30:00+25:00",
    ]
    assert set(evaluate_column_function(spark, inputs, times.from_iso_text)) == {None}


@pytest.mark.parametrize("zone", ["Europe/London", "America/St_Johns"])
@settings(max_examples=5, deadline=None, database=None)
@given(millis=st.lists(st.integers(0, 10**13 - 1), min_size=50, max_size=200))
def test_local_formatting_matches_python_and_round_trips(spark, zone, millis):
    def round_trip(millis_col):
        formatted = times.format_local_timestamp(
            times.from_epoch_millis(millis_col), zone
        )
        return F.struct(
            formatted.alias("text"), times.from_iso_text(formatted).alias("instant")
        )

    timestamps = [utc_time("1970-01-01") + timedelta(milliseconds=n) for n in millis]
    expected = [
        {"text": str(t.astimezone(ZoneInfo(zone))), "instant": t} for t in timestamps
    ]
    assert evaluate_column_function(spark, map(str, millis), round_trip) == expected


def test_time_bucket_start_rounds_down(spark):
    timestamps = [
        utc_time("10:15"),
        utc_time("10:29:59.999999"),
        utc_time("1969-12-31 23:59:59.5"),
        None,
    ]
    bucket_starts = evaluate_column_function(
        spark,
        timestamps,
        lambda c: times.time_bucket_start(c, minutes(15)),
        "timestamp",
    )
    assert bucket_starts == [
        utc_time("10:15"),
        utc_time("10:15"),
        utc_time("1969-12-31 23:45"),
        None,
    ]
