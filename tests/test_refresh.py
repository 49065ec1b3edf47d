"""Test the jobs that overwrite hourly table partitions, using real partition directories."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from railtally import schemas
from railtally.jobs import refresh
from railtally.jobs.backfill import backfill
from railtally.jobs.feed_to_table import run_table_pipeline
from railtally.sources import raw_zone
from railtally.sources.catalog_table import CatalogTable
from railtally.sources.hours import HourPartition
from railtally.sources.lake import Lake
from railtally.sources.topics import FolderTopic
from tests.support import (
    add_parquet_file,
    arrow_table,
    utc_time,
    row_multiset,
    create_df,
    land_file,
)

SEVEN, EIGHT, NINE = (HourPartition.parse("2025-07-01", hour) for hour in (7, 8, 9))


def record(train_id: str, actual_time: str | None) -> dict:
    return {
        "train_id": train_id,
        "actual_timestamp": (
            utc_time(actual_time).isoformat() if actual_time else "None"
        ),
    }


def read_stored_movements(lake: Lake) -> list[tuple]:
    return sorted(row_multiset(lake.movements.read(), "hour", "train_id").elements())


def collect_outcomes(runs_df) -> list[tuple]:
    return sorted(
        row_multiset(runs_df, "process_hour", "outcome", "row_count").elements()
    )


def test_rerun_loads_late_files_and_preserves_other_partitions(lake):
    land_file(lake, "07", record("A", "07:10"), record("untimed", None))
    land_file(lake, "08", record("B", "08:10"))
    refresh.refresh_hours(lake, [SEVEN, EIGHT])
    land_file(lake, "07", record("A", "07:10"))
    land_file(lake, "08", record("not yet", "08:20"))

    assert collect_outcomes(refresh.refresh_hours(lake, [SEVEN, NINE])) == [
        ("07", "loaded", 3),
        ("09", "skipped", 0),
    ]
    assert read_stored_movements(lake) == [
        ("07", "A"),
        ("07", "A"),
        ("07", "untimed"),
        ("08", "B"),
    ]
    assert lake.run_log.read().count() == 4


def test_rejected_or_missing_partition_leaves_table_unchanged(lake):
    land_file(lake, "07", record("A", "07:10"))
    refresh.refresh_hours(lake, [SEVEN])
    land_file(lake, "07", record("misfiled", "08:00"))

    assert collect_outcomes(refresh.refresh_hours(lake, [SEVEN])) == [
        ("07", "rejected", 2)
    ]
    assert collect_outcomes(refresh.refresh_hours(lake, [NINE])) == [
        ("09", "skipped", 0)
    ]
    assert read_stored_movements(lake) == [("07", "A")]


def test_refresh_stale_hours_recovers_run_interrupted_before_load(lake, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    land_file(lake, "07", record("A", "07:10"))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(CatalogTable, "replace", raise_interrupted)
        refresh.refresh_hours(lake, [SEVEN])

    assert collect_outcomes(refresh.refresh_stale_hours(lake)) == [("07", "loaded", 1)]
    assert read_stored_movements(lake) == [("07", "A")]


def test_different_partitions_can_be_refreshed_concurrently(lake):
    hours = [SEVEN, EIGHT, NINE]
    for hour in hours:
        land_file(lake, hour.hour, record("A", f"{hour.hour}:10"))

    with ThreadPoolExecutor(len(hours)) as pool:
        list(pool.map(lambda hour: refresh.refresh_hours(lake, [hour]), hours))

    assert read_stored_movements(lake) == [("07", "A"), ("08", "A"), ("09", "A")]
    assert lake.run_log.read().count() == 3


def test_transform_and_load_as_separate_steps(lake):
    land_file(lake, "07", record("A", "07:10"))
    land_file(lake, "08", record("B", "08:10"))
    land_file(lake, "09")
    for hours in ([SEVEN], [EIGHT], [EIGHT], [NINE]):
        refresh.transform_hours(lake, hours)

    refresh.load_hours(lake.processed.rows(), lake.movements)
    reload_report_df = refresh.load_hours(
        lake.processed.rows([EIGHT, NINE]), lake.movements
    )

    assert row_multiset(reload_report_df) == {
        ("2025070108", "loaded", 1, 1, 1, 1, 1): 1
    }
    assert refresh.load_hours(lake.processed.rows([NINE]), lake.movements).isEmpty()
    assert read_stored_movements(lake) == [("07", "A"), ("08", "B")]


def test_backfill_moves_mispartitioned_records_and_is_idempotent(lake):
    land_file(lake, "07", record("misfiled", "08:00"), record("untimed", None))
    land_file(lake, "08", record("B", "08:10"))

    for _ in range(2):
        backfill(lake)
        assert read_stored_movements(lake) == [
            ("07", "untimed"),
            ("08", "B"),
            ("08", "misfiled"),
        ]


def test_refresh_does_not_drop_or_duplicate_records_moved_by_backfill(lake):
    land_file(lake, "07", record("A", "07:10"), record("misfiled", "08:00"))
    land_file(lake, "08", record("B", "08:10"))
    expected = [("07", "A"), ("08", "B"), ("08", "misfiled")]
    assert read_stored_movements(lake) == []

    backfill(lake)
    assert read_stored_movements(lake) == expected
    assert collect_outcomes(refresh.refresh_stale_hours(lake)) == []
    assert read_stored_movements(lake) == expected
    refresh.transform_hours(lake, [EIGHT])
    assert row_multiset(lake.processed.rows(), "train_id") == {
        ("B",): 1,
        ("misfiled",): 1,
    }

    land_file(lake, "07", record("late", "07:20"))
    land_file(lake, "08", record("late", "08:20"))
    assert collect_outcomes(refresh.refresh_stale_hours(lake)) == [
        ("07", "loaded", 2),
        ("08", "loaded", 3),
    ]
    assert read_stored_movements(lake) == sorted(
        [*expected, ("07", "late"), ("08", "late")]
    )


def test_refresh_stale_hours_reads_only_partitions_recorded_at_ingestion(
    spark, lake, tmp_path, monkeypatch
):
    def append_batch(batch_id: str, *hours: HourPartition) -> int:
        lines_df = create_df(
            spark,
            [("{}", *hour) for hour in hours * 50],
            "line_text string, dt string, hour string",
        )
        file_count = lake.raw.append(lines_df.repartition(8), batch_id)
        # Simulate an object store, where directory modification times don't reflect new files.
        for partition_dir in tmp_path.glob("raw/dt=*/hour=*"):
            os.utime(partition_dir, (0, 0))
        return file_count

    assert append_batch("first", SEVEN, EIGHT) == 2
    refresh.refresh_stale_hours(lake)
    append_batch("second", EIGHT)
    scanned_paths = []
    read_ndjson = raw_zone.read_ndjson
    monkeypatch.setattr(
        raw_zone,
        "read_ndjson",
        lambda s, paths: scanned_paths.extend(paths) or read_ndjson(s, paths),
    )
    monkeypatch.delattr(raw_zone.RawZone, "files")

    assert collect_outcomes(refresh.refresh_stale_hours(lake)) == [
        ("08", "loaded", 100)
    ]
    assert list(map(HourPartition.of_folder, scanned_paths)) == [EIGHT]


def test_table_pipeline_processes_data_incrementally(spark, lake, tmp_path):
    def publish_frame(train_id: str, actual_time: str) -> None:
        body = {
            "train_id": train_id,
            "actual_timestamp": int(utc_time(actual_time).timestamp()) * 1000,
        }
        payload = json.dumps([{"header": {"msg_type": "0003"}, "body": body}])
        add_parquet_file(
            tmp_path / "frames",
            arrow_table([(1, "m", utc_time("12:00"), payload)], schemas.FRAME_SCHEMA),
        )

    def run_pipeline() -> list[tuple]:
        return collect_outcomes(
            run_table_pipeline(
                lake, FolderTopic(spark, str(tmp_path / "frames")).frames()
            )
        )

    publish_frame("A", "07:10")
    publish_frame("B", "08:10")
    assert run_pipeline() == [("07", "loaded", 1), ("08", "loaded", 1)]
    assert run_pipeline() == []
    publish_frame("C", "07:20")
    assert run_pipeline() == [("07", "loaded", 2)]
    assert read_stored_movements(lake) == [("07", "A"), ("07", "C"), ("08", "B")]
