"""Test that the ML models beat their baselines on held-out data without look-ahead leakage."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.learning import (
    location_clusters,
    next_report,
    terminus_delay,
    volume_forecast,
)
from railtally.learning.unusual_journeys import score_journeys
from railtally.plans.learning import queries
from railtally.plans.learning.queries import CUTOFF
from railtally.sources.dataset import Dataset
from tests.support import (
    utc_time,
    row_multiset,
    create_df,
    truncate_to_hour,
    minutes,
    movements,
    records,
    table_rows,
    to_epoch_seconds,
)

REPORT_COLUMNS = (
    "train_id",
    "actual_timestamp",
    "event_type",
    "loc_stanox",
    "planned_timestamp",
)


def report_pairs(data_dir):
    """Return (report, next report time, next report is late) for each train's consecutive reports."""
    reports = {
        tuple(row.values())
        for row in table_rows(data_dir, "movements", *REPORT_COLUMNS)
    }
    ordered = sorted(report for report in reports if None not in report)
    return [
        (a, b[1], b[1] - b[4] >= minutes(1))
        for a, b in pairwise(ordered)
        if a[0] == b[0]
    ]


def terminus_examples(data_dir):
    """Map each (train, actual time, planned time, final delay) example to its train's termination time."""
    valid_reports = [
        (
            row["train_id"],
            row["actual_timestamp"],
            row["planned_timestamp"],
            row["train_terminated"],
        )
        for row in table_rows(data_dir, "movements")
        if row["train_id"] not in (None, "", "0000000000")
        and row["actual_timestamp"]
        and row["planned_timestamp"]
    ]
    terminations = {
        train: (actual, to_epoch_seconds(actual) - to_epoch_seconds(planned))
        for train, actual, planned, _ in sorted(
            row for row in valid_reports if row[3] == "true"
        )
    }
    return {
        (train, actual, planned, terminations[train][1]): terminations[train][0]
        for train, actual, planned, _ in valid_reports
        if train in terminations and actual < terminations[train][0]
    }


def test_next_report_predictions_cover_every_example(spark, hostile):
    predictions = row_multiset(queries.predict_next_report_late(spark, hostile))

    expected = {
        (*report, late): 1
        for report, _, late in report_pairs(hostile)
        if report[1] >= CUTOFF
    }
    assert Counter(row[:-1] for row in predictions.elements()) == expected
    assert all(0 <= row[-1] <= 1 for row in predictions)


@pytest.mark.parametrize(
    "size", ["sf0.001", "sf0.01", pytest.param("sf0.1", marks=pytest.mark.slow)]
)
def test_next_report_model_beats_base_rate_baseline(spark, recorded, size):
    data_dir = str(Path(recorded).with_name(size))
    base_rate = fmean(
        late for _, label_time, late in report_pairs(data_dir) if label_time < CUTOFF
    )
    predictions = records(queries.predict_next_report_late(spark, data_dir))

    brier_score = fmean(
        (row["probability"] - row["next_late"]) ** 2 for row in predictions
    )
    assert brier_score <= 0.7 * fmean(
        (base_rate - row["next_late"]) ** 2 for row in predictions
    )


def test_terminus_predictions_cover_every_example(spark, hostile):
    predictions = row_multiset(queries.predict_terminus_delay(spark, hostile))

    expected = {
        example: 1 for example in terminus_examples(hostile) if example[1] >= CUTOFF
    }
    assert Counter(row[:-1] for row in predictions.elements()) == expected
    assert np.isfinite([row[-1] for row in predictions]).all()


def test_terminus_model_beats_training_mean_baseline(spark, recorded):
    mean = fmean(
        e[3]
        for e, terminated_at in terminus_examples(recorded).items()
        if terminated_at < CUTOFF
    )
    predictions = row_multiset(queries.predict_terminus_delay(spark, recorded))

    mse = fmean((predicted - actual) ** 2 for *_, actual, predicted in predictions)
    assert mse <= 0.9 * fmean((mean - actual) ** 2 for *_, actual, _ in predictions)


@pytest.mark.parametrize(
    ("backtest", "outcome"),
    [
        (next_report.backtest, "next_late"),
        (terminus_delay.backtest, "final_delay_seconds"),
        (volume_forecast.backtest, "record_count"),
    ],
)
def test_later_reports_do_not_change_earlier_predictions(
    spark, hostile, backtest, outcome
):
    as_of = CUTOFF + minutes(30)
    original_df = Dataset(spark, hostile).read("movements")
    future_df = original_df.where(F.col("actual_timestamp") > as_of)
    perturbed_df = original_df.unionByName(
        future_df.withColumn(
            "actual_timestamp", F.col("actual_timestamp") + F.lit(minutes(7))
        )
    )

    def collect_predictions(history_df):
        rows = row_multiset(backtest(history_df, CUTOFF).drop(outcome))
        return {row[:-1]: row[-1] for row in rows if row[1] <= as_of}

    expected = collect_predictions(original_df)
    assert expected
    assert collect_predictions(perturbed_df) == pytest.approx(expected)


def test_forecast_beats_hourly_mean_baseline(spark, recorded):
    counts = Counter(
        (row["toc_id"], truncate_to_hour(row["actual_timestamp"]))
        for row in table_rows(recorded, "movements")
        if row["toc_id"] is not None and row["actual_timestamp"]
    )
    history = [key for key in counts.elements() if key[1] < CUTOFF]
    company_counts = Counter(toc for toc, _ in history)
    horizon = [CUTOFF + minutes(60 * n) for n in range(48)]

    predictions = row_multiset(queries.forecast_hourly_movements(spark, recorded))

    assert {row[:3] for row in predictions} == {
        (t, h, counts[t, h]) for t in company_counts for h in horizon
    }
    actual, forecast = (
        [sum(row[i] for row in predictions if row[1] == h) for h in horizon]
        for i in (2, 3)
    )
    baseline = len(history) / (
        (CUTOFF - min(hour for _, hour in history)) / minutes(60)
    )
    assert (
        np.abs(np.subtract(forecast, actual)).mean()
        <= 0.7 * np.abs(np.subtract(baseline, actual)).mean()
    )
    for toc, row_count in company_counts.items():
        share = sum(row[3] for row in predictions if row[0] == toc) / sum(forecast)
        assert share == pytest.approx(row_count / len(history))


def test_forecast_uses_london_local_time_and_ignores_outages(spark):
    days_loaded = ("2025-10-22", "2025-10-24", "2025-10-25")
    peak_rows = [
        {"toc_id": "06", "actual_timestamp": utc_time(f"{day} 07:30")}
        for day in days_loaded
    ] * 10

    forecast_df = volume_forecast.backtest(
        movements(spark, peak_rows), utc_time("2025-10-27"), hours=24
    )

    assert row_multiset(forecast_df.where("forecast_count > 0")) == {
        ("06", utc_time("2025-10-27 08:00"), 0, 10.0): 1
    }


def test_clusters_explain_most_of_the_variance(spark, recorded):
    clusters_pdf = queries.cluster_locations(spark, recorded).toPandas()
    shares = clusters_pdf[["early_share", "on_time_share", "late_share"]]

    assert np.allclose(shares.sum(axis=1), 1)
    assert set(clusters_pdf["cluster_id"]) == set(range(5))
    within_cluster_sse = (
        (shares - shares.groupby(clusters_pdf["cluster_id"]).transform("mean"))
        .pow(2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.35 * (shares - shares.mean()).pow(2).sum().sum()


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    reports = [
        ("1", "LATE"),
        ("2", "LATE"),
        ("2", "LATE"),
        ("3", "EARLY"),
        ("3", "late"),
        ("", "LATE"),
    ]
    df = movements(
        spark,
        [
            {"loc_stanox": stanox, "variation_status": status}
            for stanox, status in reports
        ],
    )

    actual = row_multiset(
        location_clusters.cluster_locations(df),
        "loc_stanox",
        "record_count",
        "cluster_id",
    )
    assert sorted(actual) == [("1", 1, 0), ("2", 2, 0), ("3", 1, 1)]


def test_only_injected_anomalies_are_flagged_as_unusual(spark):
    rng = random.Random(2)

    def make_journey(
        train_id,
        service="S",
        locations="ABCDEF",
        leg_minutes=10,
        delay_per_leg=0,
        source="AUTOMATIC",
    ):
        return [
            {
                "train_id": train_id,
                "train_service_code": service,
                "loc_stanox": location,
                "event_source": source,
                "planned_timestamp": utc_time("08:00") + minutes(leg_minutes * n),
                "actual_timestamp": utc_time("08:00")
                + minutes((leg_minutes + delay_per_leg) * n + rng.randint(0, 2)),
            }
            for n, location in enumerate(locations)
        ]

    rows = [
        row
        for n in range(30)
        for row in make_journey(f"usual{n}")
        + make_journey(f"slow{n}", "SLOW", leg_minutes=40)
    ]
    rows += (
        make_journey("diverted", locations="ABXYZF")
        + make_journey("held", delay_per_leg=15)
        + make_journey("by hand", source="MANUAL")
    )
    rows += (
        make_journey("only one", "RARE")
        + make_journey("0000000000")
        + make_journey("no service", None)
        + [{}]
    )

    scored_df = score_journeys(movements(spark, rows))

    assert scored_df.count() == 64
    assert sorted(
        row_multiset(scored_df.where("is_unusual"), "train_id", "aspect")
    ) == [
        ("by hand", "reporting"),
        ("diverted", "route"),
        ("held", "timing"),
    ]


def test_terminus_model_extrapolates_and_is_robust_to_outliers(spark):
    def make_reports(delay_pairs):
        rows = [
            (utc_time("08:00") + minutes(current), utc_time("08:00"), 60 * final)
            for current, final in delay_pairs
        ]
        return create_df(
            spark,
            rows,
            "actual_timestamp timestamp, planned_timestamp timestamp, final_delay_seconds long",
        )

    inliers = [(delay, delay + 2) for delay in range(-5, 90)] * 20
    model = terminus_delay.train(make_reports([*inliers, (500_000, 3), (3, 500_000)]))

    predictions = records(
        terminus_delay.predict(model, make_reports([(120, 0), (180, 0), (360, 0)]))
    )
    assert [
        row["predicted_delay_seconds"] / 60 for row in predictions
    ] == pytest.approx([122, 182, 362], rel=0.05)
