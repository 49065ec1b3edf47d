"""Test that connection counts are exact and shuffle volume scales with station calls rather than call pairs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from railtally.analytics.connections import missed_connections
from tests.support import utc_time, row_multiset, minutes, movements
from tests.task_metrics import measured


def make_station_call(
    train_id: str, location: str, event_type: str, scheduled_time, actual_time
) -> dict:
    return {
        "train_id": train_id,
        "loc_stanox": location,
        "event_type": event_type,
        "gbtt_timestamp": scheduled_time,
        "actual_timestamp": actual_time,
    }


def test_shuffle_volume_is_linear_for_dense_timetable(spark):
    times = [utc_time("08:00") + timedelta(seconds=n) for n in range(400)]
    calls = [
        make_station_call(f"in {time}", "1", "ARRIVAL", time, time) for time in times
    ]
    calls += [
        make_station_call(
            f"out {time}", "1", "DEPARTURE", time + minutes(15), time + minutes(5)
        )
        for time in times
    ]

    with measured(spark) as metrics:
        counts = row_multiset(
            missed_connections(movements(spark, calls)),
            "connection_count",
            "missed_count",
        )

    assert counts == {(400 * 400, 400 * 399 // 2): 1}
    assert metrics.shuffled_rows <= 6 * len(calls)


@pytest.mark.parametrize(
    ("change", "longest_wait"), [(minutes(5), minutes(30)), (minutes(4), minutes(4))]
)
def test_connection_counts_match_brute_force(spark, change, longest_wait):
    rng, calls = random.Random(2), {}
    for _ in range(900):
        scheduled_time = (
            utc_time("21:00")
            + minutes(rng.randrange(400))
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )
        key = (
            str(rng.randrange(1, 9)),
            rng.choice("12"),
            rng.choice(["ARRIVAL", "DEPARTURE"]),
            scheduled_time,
        )
        calls[key] = scheduled_time + minutes(rng.randrange(-5, 40))
    connection_counts = Counter()
    missed_counts = Counter()
    for (train_id, location, event_type, scheduled_time), actual_time in calls.items():
        for (
            other_train_id,
            other_location,
            other_event_type,
            scheduled_departure,
        ), actual_departure in calls.items():
            if (event_type, other_event_type, other_location) == (
                "ARRIVAL",
                "DEPARTURE",
                location,
            ) and train_id != other_train_id:
                if change <= scheduled_departure - scheduled_time <= longest_wait:
                    connection_counts[scheduled_time.date(), location] += 1
                    missed_counts[scheduled_time.date(), location] += (
                        actual_departure < actual_time + change
                    )

    movements_df = movements(
        spark,
        [make_station_call(*key, actual_time) for key, actual_time in calls.items()],
    )

    assert row_multiset(
        missed_connections(movements_df, change, longest_wait).drop("pct_missed")
    ) == {
        (*key, count, missed_counts[key]): 1 for key, count in connection_counts.items()
    }
