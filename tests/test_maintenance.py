"""Test the compaction, event table, daily summary and company load jobs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.times import hour_partition_columns
from railtally.jobs import compaction
from railtally.jobs.companies import load_companies
from railtally.jobs.daily_summary import DailySummary
from railtally.jobs.events import EventTable, rebuild_events
from railtally.jobs.refresh import refresh_stale_hours
from railtally.plans.warehouse import queries
from railtally.sources.dataset import Dataset
from railtally.sources.hours import HourPartition, list_hour_partition_dirs
from railtally.sources.raw_zone import read_ndjson
from tests.support import (
    utc_time,
    row_multiset,
    create_df,
    land_file,
    movements,
    records,
    spoil_date,
)

LINE_COLUMNS = ("dt", "hour", "line_text")


def make_event(train_id: str | None, actual_time: str, **fields) -> dict:
    defaults = {
        "loc_stanox": "1",
        "event_type": "ARRIVAL",
        "planned_timestamp": utc_time("08:00"),
    }
    return {
        "train_id": train_id,
        "actual_timestamp": utc_time(actual_time),
        **defaults,
        **fields,
    }


def test_compaction_report_matches_raw_partition_stats(spark, data_dir):
    lines_by_partition = {}
    for line in records(Dataset(spark, data_dir).raw_lines()):
        lines_by_partition.setdefault((line["dt"], line["hour"]), []).append(line)
    expected = Counter()
    for partition, lines in lines_by_partition.items():
        size_bytes = sum(len(line["line_text"].encode()) for line in lines)
        expected[
            (
                *partition,
                len({line["file_path"] for line in lines}),
                1,
                len(lines),
                size_bytes,
            )
        ] += 1

    assert row_multiset(queries.compact_raw_zone(spark, data_dir)) == expected


def test_compaction_splits_duplicate_lines_into_target_size_files(lake):
    land_file(lake, "07", *[{"train_id": "A" * 84}] * 1_000)
    expected = row_multiset(lake.raw.lines(), *LINE_COLUMNS)

    [report] = records(
        compaction.compact_hours(lake, lake.raw.lines(), file_bytes=10_000)
    )

    assert 5 <= report["files_after"] <= 10
    assert row_multiset(lake.raw.lines(), *LINE_COLUMNS) == expected


def test_late_files_are_read_with_compacted_files_until_recompaction(lake, tmp_path):
    for hour in ("07", "07", "08", "08"):
        land_file(lake, hour, {"train_id": "A"})
    for file in tmp_path.glob("raw/*/*/*.json"):
        os.utime(file, (0, file.stat().st_mtime - 60))
    compaction.compact_hours(lake, lake.raw.lines())
    land_file(lake, "07", {"train_id": "late"})
    land_file(lake, "09", {"train_id": "new"})
    expected = row_multiset(
        read_ndjson(lake.spark, list_hour_partition_dirs(lake.spark, lake.raw.root)),
        *LINE_COLUMNS,
    )

    assert len(lake.raw.lines().inputFiles()) == 4 + len(
        list(tmp_path.glob("compacted/*/sources/*.parquet"))
    )
    assert row_multiset(lake.raw.lines(), *LINE_COLUMNS) == expected

    compaction.compact_hours(lake, lake.raw.lines([HourPartition("2025-07-01", "07")]))

    assert len(lake.raw.lines().inputFiles()) == 3
    assert row_multiset(lake.raw.lines(), *LINE_COLUMNS) == expected


def test_refresh_reads_compacted_files_and_late_file_with_old_mtime(lake, tmp_path):
    land_file(lake, "07", {"train_id": "A"})
    compaction.compact_hours(lake, lake.raw.lines())
    [source_file] = tmp_path.glob("raw/*/*/*.json")
    source_file.write_text('{"train_id": "read from the small file"}')
    land_file(lake, "07", {"train_id": "late"})
    [late_file] = set(tmp_path.glob("raw/*/*/*.json")) - {source_file}
    os.utime(late_file, (0, 10**9))

    refresh_stale_hours(lake)

    assert row_multiset(lake.movements.read(), "train_id") == {("A",): 1, ("late",): 1}


def test_compaction_is_not_committed_on_data_loss(lake, monkeypatch):
    write_lines = compaction.write_lines
    monkeypatch.setattr(
        compaction,
        "write_lines",
        lambda lines, *args: write_lines(lines.limit(1), *args),
    )
    land_file(lake, "07", {"train_id": "A"}, {"train_id": "B"})

    with pytest.raises(compaction.CompactionError):
        compaction.compact_hours(lake, lake.raw.lines())

    assert not any("compacted-" in file for file in lake.raw.lines().inputFiles())
    assert lake.raw.lines().count() == 2


def test_rebuild_events_deduplicates_and_quarantines_unidentified_reports(spark, lake):
    corrected = make_event("A", "08:01", correction_ind="true", platform="2")
    rows = [
        make_event("A", "08:05", platform="1"),
        corrected,
        corrected,
        make_event(None, "08:00"),
    ]

    [event] = records(rebuild_events(lake, movements(spark, rows)))

    expected_fields = dict.fromkeys(schemas.MOVEMENT_FIELDS) | corrected
    assert event == expected_fields | {"corrected": True, "report_count": 3}
    assert spark.table(f"{lake.database}.unidentified_reports").count() == 1


def test_merge_is_idempotent(spark, lake):
    table = EventTable(lake)
    table.merge(
        movements(spark, [make_event("A", "08:05"), make_event("B", "08:05")]), "first"
    )
    incoming = [
        make_event("A", "08:01", correction_ind="true"),
        make_event("B", "08:01"),
        make_event("C", "08:00"),
    ]

    for _ in range(2):
        table.merge(
            movements(
                spark, [*incoming, make_event(None, "08:00"), make_event(None, "08:00")]
            ),
            "second",
        )
        assert sorted(
            row_multiset(
                table.read(), "train_id", "actual_timestamp", "merge_action"
            ).elements()
        ) == [
            ("A", utc_time("08:01"), "updated"),
            ("B", utc_time("08:05"), "unchanged"),
            ("C", utc_time("08:00"), "inserted"),
        ]
        assert table.unidentified().count() == 2


def test_merge_reads_and_rewrites_only_affected_date_partitions(spark, lake, tmp_path):
    def make_events(*planned_times: str):
        return movements(
            spark,
            [
                make_event("A", "08:05", planned_timestamp=utc_time(f"2025-{time}"))
                for time in planned_times
            ],
        )

    table = EventTable(lake)
    table.merge(make_events("03-30 07:00", "05-15 07:00", "07-01 07:00"), "first")
    with spoil_date(tmp_path, "2025-05-15"):
        table.merge(make_events("03-30 08:00", "07-01 08:00"), "second")

    assert table.read().count() == 5


def test_daily_summary_rewrites_only_affected_date_partitions(spark, lake, tmp_path):
    def make_movements(*reports):
        rows = [
            {"actual_timestamp": utc_time(time), "toc_id": toc} for time, toc in reports
        ]
        return movements(spark, rows).withColumns(
            hour_partition_columns("actual_timestamp")
        )

    def list_june_files():
        return set(tmp_path.glob("tables/daily_summary/actual_date=2025-06-30/*"))

    movements_df = make_movements(
        ("2025-06-30 07:00", "06"), ("07:10", "06"), ("08:10", "06"), ("08:20", "gone")
    )
    summary = DailySummary(lake)
    summary.rebuild(movements_df)
    files_before = list_june_files()

    for _ in range(2):
        summary.replace_hours(
            movements_df, make_movements(("08:30", "06"), ("08:40", "06"))
        )
        assert sorted(row_multiset(summary.read()).elements()) == [
            (date(2025, 6, 30), "06", None, 1),
            (date(2025, 7, 1), "06", None, 3),
        ]
    assert files_before and list_june_files() == files_before


def test_load_companies_overwrites_existing_rows(spark, lake):
    companies_df = create_df(
        spark, [("06", "Alpha"), ("06", "Alpha")], schemas.COMPANY_SCHEMA
    )
    load_companies(lake, companies_df.withColumn("toc_id", F.lit("old")))
    assert row_multiset(load_companies(lake, companies_df)) == {("06", "Alpha"): 2}
