"""Test the models, views and data quality checks on twelve movements with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.times import hour_partition_columns
from railtally.plans.catalog import all_queries
from railtally.quality import data_tests
from railtally.quality.freshness import (
    read_latest_date_partition,
    check_source_freshness,
)
from railtally.reporting import models, views
from tests.support import utc_time, row_multiset, create_df, movements, physical_plan

TODAY = date(2024, 7, 10)
COMPANIES = [("06", "Alpha"), ("23", "Beta"), ("88", "Gamma"), ("88", "Delta")]
COLUMNS = (
    "event_type",
    "actual_timestamp",
    "event_source",
    "train_id",
    "variation_status",
    "toc_id",
)
MOVEMENTS = [
    ("ARRIVAL", utc_time("2024-07-06 23:59:59"), "AUTOMATIC", "A", "LATE", "06"),
    ("DEPARTURE", utc_time("2024-07-07 00:00"), "AUTOMATIC", "B", "LATE", "23"),
    ("ARRIVAL", utc_time("2024-07-07 08:10"), "AUTOMATIC", "A", "LATE", "06"),
    ("ARRIVAL", utc_time("2024-07-11 09:00"), "MANUAL", "B", "LATE", "23"),
    ("DEPARTURE", utc_time("2024-07-09 10:00"), "AUTOMATIC", "C", "ON TIME", "88"),
    ("ARRIVAL", utc_time("2024-07-09 10:30"), "AUTOMATIC", "C", "EARLY", "88"),
    ("ARRIVAL", utc_time("2024-07-09 11:00"), "AUTOMATIC", "D", "ON TIME", "99"),
    ("DEPARTURE", utc_time("2024-07-09 11:05"), "MANUAL", "E", "ON TIME", "6"),
    ("ARRIVAL", utc_time("2024-07-10 12:00"), "AUTOMATIC", "F", "OFF ROUTE", "23"),
    ("ARRIVAL", utc_time("2024-07-10 12:30"), "AUTOMATIC", "G", "OFF ROUTE", "88"),
    ("DEPARTURE", utc_time("2024-07-10 13:00"), "AUTOMATIC", "H", None, "06"),
    ("PASS", None, "AUTOMATIC", None, "EARLY", None),
]


@pytest.fixture
def table(spark):
    df = movements(spark, [dict(zip(COLUMNS, row)) for row in MOVEMENTS])
    return df.withColumns(hour_partition_columns("actual_timestamp"))


@pytest.fixture
def companies(spark):
    return create_df(spark, COMPANIES, schemas.COMPANY_SCHEMA)


@pytest.fixture
def fact(table, companies):
    return models.build_fact(table, companies)


def test_lookback_window_starts_at_midnight_with_no_upper_bound(fact):
    assert row_multiset(models.top_late_company(fact, TODAY)) == {
        ("Beta", "LATE", 2): 1
    }


def test_unmatched_toc_ids_are_ranked_as_one_null_company(fact):
    assert row_multiset(models.top_on_time_company(fact, TODAY)) == {
        (None, "ON TIME", 2): 1
    }


def test_peak_late_hour_breaks_ties_by_earliest_hour(fact):
    assert sorted(row_multiset(models.peak_late_hour_per_day(fact))) == [
        (date(2024, 7, 6), "23:00:00", "LATE", 1),
        (date(2024, 7, 7), "00:00:00", "LATE", 1),
        (date(2024, 7, 11), "09:00:00", "LATE", 1),
    ]


def test_early_status_is_punctual_but_null_status_is_not(fact):
    expected = {("C", "Delta"), ("C", "Gamma"), ("D", None), ("E", None), (None, None)}
    assert set(row_multiset(models.never_late_or_off_route(fact))) == expected


def test_models_do_not_unpersist_cached_fact_table(fact):
    fact.cache()
    try:
        models.top_off_route_train(fact)
        assert "InMemoryRelation" in physical_plan(models.peak_late_hour_per_day(fact))
    finally:
        fact.unpersist()


def test_each_view_matches_its_query(spark, hostile):
    queries = all_queries()
    queries["build_reporting_models"](spark, hostile)

    for model in models.MODELS:
        if model.name in queries:
            view_df = spark.table(f"{model.layer}.{model.name}")
            assert row_multiset(view_df) == row_multiset(
                queries[model.name](spark, hostile)
            ), model.name


def test_views_reflect_new_loads_and_use_current_date(spark, lake, table, companies):
    views.publish_views(lake)
    assert spark.table("reporting.fct_movements").isEmpty()

    recent_row = {
        "actual_timestamp": datetime.now(timezone.utc),
        "variation_status": "LATE",
        "toc_id": "06",
    }
    lake.companies.replace(companies)
    lake.movements.replace(table)
    lake.movements.replace(
        movements(spark, [recent_row]).withColumns(
            hour_partition_columns("actual_timestamp")
        )
    )

    assert spark.table("reporting.fct_movements").count() == 16
    assert row_multiset(spark.table("reporting.top_late_company")) == {
        ("Alpha", "LATE", 1): 1
    }


def test_run_query_allows_only_read_only_statements(spark, lake, companies):
    lake.companies.replace(companies)
    views.publish_views(lake)
    select_sql = """
        WITH named AS (SELECT * FROM staging.stg_operating_companies)
        SELECT count(*) FROM named WHERE toc_id = :id -- a comment at the end
    """

    assert row_multiset(views.run_query(spark, select_sql, id="88")) == {(2,): 1}
    insert_sql = f"INSERT INTO {lake.companies.name} VALUES ('1', 'x')"
    for statement in ("DROP VIEW reporting.fct_movements", insert_sql):
        with pytest.raises(ParseException):
            views.run_query(spark, statement)


def test_staging_checks_report_failure_counts(table, companies):
    results_df = data_tests.check_staging(table, companies)

    assert results_df.count() == 14
    assert set(
        row_multiset(
            results_df.filter("status = 'fail'"),
            "column_name",
            "check_name",
            "failures",
        )
    ) == {
        ("actual_timestamp_utc", "not_null", 1),
        ("train_id", "not_null", 1),
        ("variation_status", "not_null", 1),
        ("toc_id", "not_null", 1),
        ("event_type", "accepted_values", 1),
        ("toc_id", "unique", 1),
    }


def test_schema_mismatch_fails_only_affected_checks(table):
    staged_df = models.stage_movements(table.filter("train_id = 'A'"))
    invalid_df = staged_df.drop("event_type").withColumn(
        "actual_timestamp_utc", F.lit("text")
    )

    results_df = data_tests.run_checks(
        {"stg_movements": invalid_df}, data_tests.STAGING_CHECKS
    )

    assert results_df.count() == 11
    failed_columns = row_multiset(results_df.filter("status = 'fail'"), "column_name")
    assert failed_columns == {("event_type",): 4, ("actual_timestamp_utc",): 1}


def test_clean_and_quarantined_rows_reconcile_with_input(spark, lake, table):
    quarantined_df = data_tests.quarantine_movements(lake, table)
    clean_df = spark.table(f"{lake.database}.clean_movements")

    assert row_multiset(clean_df) + row_multiset(
        quarantined_df.drop("failed_checks")
    ) == row_multiset(models.stage_movements(table))
    assert row_multiset(quarantined_df.filter("train_id = 'H'"), "failed_checks") == {
        (("not_null:variation_status",),): 1
    }


def test_freshness_status_changes_only_when_threshold_is_exceeded(table):
    as_of_times = [
        utc_time(f"2024-07-11 {time}")
        for time in ("10:00", "10:00:00.001", "11:00", "11:00:00.001")
    ]
    statuses = [
        status
        for _, status in sorted(
            row_multiset(check_source_freshness(table, as_of_times), "as_of", "status")
        )
    ]
    assert statuses == ["pass", "warn", "warn", "error"]


def test_freshness_reads_latest_partition_with_non_null_timestamp(spark, lake, table):
    assert read_latest_date_partition(lake.movements).isEmpty()

    null_timestamp_df = create_df(
        spark, [{"dt": "2024-07-12", "hour": "00"}], schemas.HOURLY_MOVEMENT_SCHEMA
    )
    lake.movements.replace(table.unionByName(null_timestamp_df))

    assert row_multiset(
        read_latest_date_partition(lake.movements), "actual_timestamp"
    ) == {(utc_time("2024-07-11 09:00"),): 1}
