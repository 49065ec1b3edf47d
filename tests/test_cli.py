"""Test the CLI commands by running them in sequence against one lake, as a scheduler would."""

from __future__ import annotations

import json

import pytest

from railtally import schemas
from railtally.cli import COMMANDS, LIVE_TABLES, main
from railtally.plans.reporting.queries import adhoc_sql
from railtally.reporting.models import MODELS
from tests.support import (
    add_parquet_file,
    arrow_table,
    utc_time,
    row_multiset,
    land_file,
)

HOUR = ("--date", "2025-07-01", "--hour", "7")


@pytest.fixture
def run(lake):
    return lambda *args: main(
        [*map(str, args), "--lake", lake.root, "--database", lake.database]
    )


@pytest.fixture
def frames(tmp_path):
    """Return a directory containing one frame that reports a late arrival at 07:10."""
    millis = int(utc_time("07:10").timestamp()) * 1000
    body = {
        "train_id": "A",
        "toc_id": "06",
        "event_type": "ARRIVAL",
        "variation_status": "LATE",
    }
    body |= {"loc_stanox": "1", "actual_timestamp": millis, "planned_timestamp": millis}
    text = json.dumps([{"header": {"msg_type": "0003"}, "body": body}])
    add_parquet_file(
        tmp_path / "frames",
        arrow_table([(1, "m", utc_time("07:11"), text)], schemas.FRAME_SCHEMA),
    )
    return tmp_path / "frames"


def test_pipeline_runs_end_to_end(spark, lake, run, frames, tmp_path, capsys):
    topic = tmp_path / "topic"
    companies_csv = tmp_path / "companies.csv"
    companies_csv.write_text("toc_id,company_name\n06,Alpha Rail\n")

    for args in [
        ("load-companies", "--csv", companies_csv),
        ("publish", "--frames", frames, "--topic", topic),
        ("land", "--topic", topic),
        ("refresh", *HOUR),
        ("derive", *HOUR),
        ("compact", *HOUR),
        ("build-cube",),
        ("test",),
        ("freshness", "--as-of", "2025-07-01T08:00"),
        ("live", "punctuality", "--topic", topic, "--output", tmp_path / "windows"),
    ]:
        assert run(*args) == 0, args
    capsys.readouterr()

    assert (
        run("sql", "SELECT * FROM reporting.top_late_company", "--today", "2025-07-02")
        == 0
    )
    assert "Alpha Rail" in capsys.readouterr().out
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "windows")), "company_name"
    ) == {("Alpha Rail",): 4}
    assert spark.table(f"{lake.database}.daily_summary").count() == 1


@pytest.mark.slow
def test_alternative_load_commands_produce_the_same_table(lake, run, frames):
    for args in [
        ("feed-to-dashboard", "--frames", frames),
        ("land", "--topic", lake.path("topic"), "--strict-flushes"),
        ("transform", *HOUR),
        ("load", *HOUR),
        ("catch-up",),
        ("compact", *HOUR),
        ("backfill",),
        ("build-models",),
        ("describe",),
    ]:
        assert run(*args) == 0, args
        assert row_multiset(lake.movements.read(), "hour", "train_id") == {
            ("07", "A"): 1
        }, args


@pytest.mark.slow
def test_every_live_table_can_be_started(lake, run, frames, tmp_path):
    topic = lake.path("topic")
    assert run("publish", "--frames", frames, "--topic", topic) == 0

    for table in LIVE_TABLES:
        assert run("live", table, "--topic", topic) == 0
    assert run("monitor", "--frames", frames) == 0
    assert run("live-load") == 0

    assert {directory.name for directory in (tmp_path / "live").iterdir()} == {
        *LIVE_TABLES,
        "feed",
        "movements",
    }


def test_query_for_another_date_or_dataset_does_not_modify_published_views(
    spark, run, hostile
):
    def get_view_definitions() -> list:
        return [
            spark.sql(f"SHOW CREATE TABLE {model.view}").first() for model in MODELS
        ]

    assert run("build-models") == 0
    published_definitions = get_view_definitions()

    assert (
        run(
            "sql",
            "WITH one AS (SELECT * FROM Reporting.`fct_movements`) FROM one",
            "--today",
            "2020-01-01",
        )
        == 0
    )
    assert run("sql", "SELECT * FROM staging.stg_movements") == 0
    result_df = adhoc_sql(
        spark,
        hostile,
        "SELECT DISTINCT 'staging.stg_movements' FROM staging.stg_movements;",
    )

    assert row_multiset(result_df) == {("staging.stg_movements",): 1}
    assert get_view_definitions() == published_definitions


def test_failed_checks_return_nonzero_exit_code(lake, run):
    land_file(lake, "07", {"actual_timestamp": "2025-07-01 09:00:00"})
    assert run("refresh", *HOUR) == 1
    assert run("freshness") == 1


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
