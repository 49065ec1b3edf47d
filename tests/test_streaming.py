"""Test that streaming output is independent of batch boundaries, input order, restarts and replays."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from railtally import schemas
from railtally.operators.flushes import assign_flush_numbers
from railtally.plans.catalog import all_queries, get_equivalent_sql
from railtally.scratch import ScratchSpace
from railtally.sources.dataset import TABLE_SCHEMAS, Dataset
from railtally.sources.files import stream_parquet
from railtally.sources.topics import FlushPolicy, FolderTopic
from railtally.streaming import dashboards, ingestion, landing
from railtally.streaming.feed_monitor import feed_health
from railtally.streaming.overdue import overdue_alerts
from railtally.streaming.running_times import running_times
from railtally.streaming.sessions import train_sessions
from railtally.streaming.sinks import append_rows
from tests.support import (
    add_parquet_file,
    arrow_table,
    assert_matches_sql,
    utc_time,
    row_multiset,
    create_df,
    land_file,
    payload,
    spoil_date,
)

# Query name -> (streaming job, source table, whether the job also takes the companies table).
JOBS = {
    "stream_fact_movements": (ingestion.feed_fact, "topic_messages", True),
    "stream_deduplicate_reports": (
        ingestion.deduplicate_reports,
        "topic_messages",
        False,
    ),
    "stream_status_counts": (dashboards.hourly_status_counts, "topic_messages", False),
    "stream_never_late_trains": (dashboards.never_late_trains, "topic_messages", True),
    "stream_sliding_punctuality": (dashboards.sliding_punctuality, "movements", True),
    "stream_train_positions": (dashboards.train_positions, "movements", False),
    "stream_train_sessions": (train_sessions, "movements", False),
    "stream_departure_arrival_match": (running_times, "movements", False),
    "stream_overdue_trains": (overdue_alerts, "movements", False),
    "stream_feed_monitor": (feed_health, "feed_frames", False),
}
TIME_COLUMNS = {
    "topic_messages": "broker_time",
    "movements": "actual_timestamp",
    "feed_frames": "received_at",
}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class FileStreamSource:
    """A Parquet streaming source that tests append to one batch at a time."""

    def __init__(self, spark, folder: Path, schema) -> None:
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = stream_parquet(spark, str(folder), schema)

    def add(self, *rows) -> None:
        add_parquet_file(self.folder, arrow_table(rows, self.schema))


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions: each run opens a state store per partition, which dominates test time."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def reports(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "reports", schemas.MOVEMENT_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)


def make_report(clock: str, **fields) -> dict:
    return {"train_id": "A", "actual_timestamp": utc_time(clock), **fields}


def message(clock: str, **fields) -> tuple:
    return (
        0,
        utc_time("23:00"),
        payload(actual_timestamp=utc_time(clock).isoformat(), **fields),
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_out_of_order_batches_and_crash(
    spark, hostile, tmp_path, name
):
    start_job, table_name, needs_companies = JOBS[name]
    dataset = Dataset(spark, hostile)
    source = FileStreamSource(spark, tmp_path / "source", TABLE_SCHEMAS[table_name])
    inputs = (
        [source.stream, dataset.read("operating_companies")]
        if needs_companies
        else [source.stream]
    )

    # Split the rows into three time-ordered batches, assigning about a third of them to a random batch.
    rows = pq.read_table(dataset.path(table_name)).sort_by(TIME_COLUMNS[table_name])
    rng = random.Random(4)
    batch_ids = [
        rng.choice([3 * n // len(rows)] * 2 + [rng.randrange(3)])
        for n in range(len(rows))
    ]
    for batch_id in range(3):
        add_parquet_file(
            source.folder,
            rows.filter([assigned_id == batch_id for assigned_id in batch_ids]),
        )
        job = start_job(*inputs, str(tmp_path / "job")).drain()
        if batch_id == 1:
            delete_last_commit(tmp_path / "job" / "checkpoint")

    assert_matches_sql(job.read(), get_equivalent_sql(all_queries()[name]), hostile)


@pytest.mark.parametrize(
    "start_job",
    [
        train_sessions,
        overdue_alerts,
        running_times,
        feed_health,
        dashboards.train_positions,
    ],
)
def test_batch_with_current_and_late_rows_skips_intermediate_partitions(
    spark, tmp_path, start_job
):
    source = FileStreamSource(
        spark,
        tmp_path / "source",
        schemas.FRAME_SCHEMA if start_job is feed_health else schemas.MOVEMENT_SCHEMA,
    )
    job = start_job(source.stream, str(tmp_path / "job"))
    departure_fields = {
        "event_type": "DEPARTURE",
        "loc_stanox": "1",
        "next_report_stanox": "2",
        "next_report_run_time": "5",
    }

    def process_batch(clock: str, *days: str):
        timestamps = {day: utc_time(f"2025-{day} {clock}") for day in days}
        source.add(
            *(
                {
                    "train_id": day,
                    "message_id": day,
                    "actual_timestamp": ts,
                    "received_at": ts,
                    **departure_fields,
                }
                for day, ts in timestamps.items()
            )
        )
        return job.drain().read()

    initial_count = process_batch("08:00", "03-30", "05-15", "07-01").count()
    with spoil_date(tmp_path / "job", "2025-05-15"):
        process_batch("10:00", "03-30", "07-01")

    assert job.read().count() == (
        initial_count if start_job is dashboards.train_positions else initial_count + 2
    )


def test_late_arriving_report_merges_two_sessions(reports, tmp_path):
    job = train_sessions(reports.stream, str(tmp_path))

    reports.add(make_report("08:00"), make_report("09:00"))
    assert job.drain().read().count() == 2
    reports.add(make_report("08:30", variation_status="LATE"))
    assert row_multiset(job.drain().read()) == {
        ("A", utc_time("08:00"), utc_time("09:00"), 3, 1): 1
    }


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_late_report(
    reports, tmp_path
):
    job = overdue_alerts(reports.stream, str(tmp_path))

    reports.add(
        make_report("08:00", next_report_run_time="5"),
        make_report("08:15", train_id="B"),
    )
    assert not row_multiset(job.drain().read())
    reports.add(make_report("08:16", train_id="B"))
    assert row_multiset(job.drain().read()) == {
        ("A", utc_time("08:00"), utc_time("08:15"), None): 1
    }
    reports.add({})
    assert row_multiset(job.drain().read()) == {
        ("A", utc_time("08:00"), utc_time("08:15"), None): 1
    }
    reports.add(make_report("08:15"))
    assert not row_multiset(job.drain().read())


def test_arrival_updates_unmatched_departure(reports, tmp_path):
    job = running_times(reports.stream, str(tmp_path))

    reports.add(
        make_report(
            "08:00", event_type="DEPARTURE", loc_stanox="1", next_report_stanox="2"
        )
    )
    assert row_multiset(job.drain().read()) == {
        ("A", "1", "2", utc_time("08:00"), None, None): 1
    }
    reports.add(make_report("09:00", event_type="ARRIVAL", loc_stanox="2"))
    assert row_multiset(job.drain().read()) == {
        ("A", "1", "2", utc_time("08:00"), utc_time("09:00"), 3600): 1
    }


def test_redelivery_requires_strictly_earlier_frame(spark, tmp_path):
    frames = FileStreamSource(spark, tmp_path / "frames", schemas.FRAME_SCHEMA)
    job = feed_health(frames.stream, str(tmp_path))

    def process_frame(clock: str) -> list[tuple]:
        frames.add((1, "same id", utc_time(clock), "[]"))
        return sorted(
            row_multiset(
                job.drain().read(), "window_start", "frame_count", "redelivered_count"
            )
        )

    assert process_frame("08:06") == [(utc_time("08:05"), 1, 0)]
    assert process_frame("08:06") == [(utc_time("08:05"), 2, 0)]
    assert process_frame("08:01") == [
        (utc_time("08:00"), 1, 0),
        (utc_time("08:05"), 2, 2),
    ]


def test_deduplication_drops_duplicates_and_quarantines_incomplete_keys(
    spark, topic, tmp_path
):
    key_fields = {"train_id": "A", "event_type": "ARRIVAL", "loc_stanox": "1"}
    job_dir = tmp_path / "job"

    topic.add(message("08:00", **key_fields), message("08:00"))
    ingestion.deduplicate_reports(topic.stream, str(job_dir)).drain()
    topic.add(
        (
            1,
            utc_time("23:30"),
            payload(actual_timestamp="2025-07-01 09:00:00+01:00", **key_fields),
        )
    )
    ingestion.deduplicate_reports(topic.stream, str(job_dir)).drain()

    assert (
        sum(len(pq.read_table(file)) for file in (job_dir / "table").rglob("*.parquet"))
        == 1
    )
    assert row_multiset(spark.read.parquet(str(job_dir / "set_aside" / "table"))) == {
        message("08:00"): 1
    }


def test_quarantine_preserves_original_bytes(topic, tmp_path):
    # Simulate a corrupt payload with bytes that are not valid UTF-8.
    topic.add((7, utc_time("08:00"), b"\xff\xfe{}"), message("08:00"))
    quarantined_df = (
        ingestion.quarantine_messages(topic.stream, str(tmp_path)).drain().read()
    )
    assert row_multiset(quarantined_df, "payload", "reason") == {
        (b"\xff\xfe{}", "invalid_utf8"): 1
    }


def test_landing_appends_to_old_partitions_and_is_idempotent_after_crash(
    lake, topic, tmp_path
):
    def run_landing() -> dict[Path, bytes]:
        landing.land_messages(topic.stream, lake.raw, lake.checkpoint("land")).drain()
        return {
            file: file.read_bytes()
            for file in (tmp_path / "raw").glob("dt=*/hour=*/*.json")
        }

    topic.add(message("07:10"), message("09:10"))
    initial_files = run_landing()
    delete_last_commit(tmp_path / "checkpoints" / "land")
    assert run_landing() == initial_files

    topic.add((0, utc_time("23:00"), b"not json"))
    assert run_landing() == initial_files

    topic.add(message("07:20"))
    final_files = run_landing()
    [new_file] = final_files.keys() - initial_files.keys()
    assert new_file.parent.name == "hour=07"
    assert initial_files.items() <= final_files.items()


def test_flush_triggers_on_size_or_timeout_regardless_of_event_hour(lake, topic):
    payloads = [
        payload(actual_timestamp=f"2025-07-01 {hour}:10:00") for hour in ("06", "07")
    ]
    burst_times = [
        utc_time("07:59:52") + timedelta(milliseconds=10 * n) for n in range(1500)
    ]
    sparse_times = [
        utc_time("08:30:30"),
        utc_time("08:31:29.999"),
        utc_time("08:31:30"),
    ]
    topic.add(
        *(
            (n, arrival, payloads[n % 2])
            for n, arrival in enumerate(burst_times + sparse_times)
        ),
        (0, burst_times[0], b"broken"),
    )

    job = landing.land_in_strict_flushes(
        topic.stream, lake.raw, lake.checkpoint("land")
    )

    assert sorted(row_multiset(landing.build_flush_report(job.drain().read()))) == [
        (0, 1, utc_time("07:59:52"), 1000, 2, "size"),
        (0, 2, utc_time("08:00:02"), 500, 2, "time"),
        (0, 3, utc_time("08:30:30"), 2, 2, "time"),
        (0, 4, utc_time("08:31:30"), 1, 1, "time"),
    ]


@pytest.mark.parametrize(
    ("records", "wait"), [(7, timedelta(minutes=20)), (90, timedelta(hours=2))]
)
def test_flush_numbers_match_sequential_buffer_model(spark, records, wait):
    gaps = random.Random(3).choices([0, 1, 5, 20, 200], [40, 30, 20, 3, 1], k=600)
    arrivals = list(
        accumulate((timedelta(minutes=gap) for gap in gaps), initial=utc_time("00:00"))
    )
    expected, buffer, flush_no = {(-1, 0): 1}, [], 0
    for offset, arrival in enumerate(arrivals):
        if len(buffer) in (0, records) or arrival >= buffer[0] + wait:
            buffer, flush_no = [], flush_no + 1
        buffer.append(arrival)
        expected[offset, flush_no] = 1
    arrivals_df = create_df(
        spark, [*enumerate(arrivals), (-1, None)], "offset long, arrival timestamp"
    ).repartition(3)

    with ScratchSpace() as scratch:
        numbered_df = assign_flush_numbers(
            arrivals_df, "arrival", "offset", records, wait, scratch
        )
        assert row_multiset(numbered_df, "offset", "flush_no") == expected


def test_flushes_include_every_parseable_message(spark, hostile):
    queries = all_queries()
    flushed_total_df = queries["micro_batch_flush"](spark, hostile).agg(
        F.sum("record_count")
    )
    assert row_multiset(flushed_total_df) == {
        (queries["event_hour_partitions"](spark, hostile).count(),): 1
    }


def test_graceful_shutdown_flushes_pending_messages(lake, topic, tmp_path):
    job = landing.land_messages(topic.stream, lake.raw, lake.checkpoint("land"))
    stop_event = Event()
    topic.add(message("07:10"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.follow, stop_event, every_seconds=10**6)
        while not (future.done() or (tmp_path / "checkpoints/land/commits/0").exists()):
            time.sleep(0.1)
        topic.add(message("08:10"))
        stop_event.set()
        assert future.result().read().count() == 2


def test_record_threshold_triggers_flush_before_timeout(spark, lake, topic):
    source = FolderTopic(spark, str(topic.folder), FlushPolicy(records=3, seconds=3600))
    stop_event = Event()
    job = landing.land_messages(source.messages(), lake.raw, lake.checkpoint("land"))
    poll_results = []
    topic.add(*[message("07:10")] * 3)

    def add_message_and_check_flush(last_flush) -> bool:
        topic.add(message("07:10"))
        poll_results.append((job.read().count(), source.is_flush_due(last_flush)))
        if len(poll_results) == 4:
            stop_event.set()
        return poll_results[-1][1]

    assert (
        job.follow_flushes(stop_event, add_message_and_check_flush).read().count() == 7
    )
    assert poll_results == [(3, False), (3, False), (3, True), (6, False)]
    assert source.is_flush_due(utc_time("00:00"))


def test_follow_propagates_query_failure_and_stops_stream(spark, topic, tmp_path):
    failing_df = topic.stream.select(
        F.raise_error("made-up failure").cast("string").alias("x")
    )
    topic.add(message("07:10"))

    with pytest.raises(StreamingQueryException):
        append_rows(failing_df, str(tmp_path)).follow(Event(), every_seconds=1)
    assert not spark.streams.active


def test_raw_files_are_loaded_exactly_once_from_old_and_new_partitions(lake):
    def load():
        return row_multiset(
            ingestion.load_raw_files(lake.raw, lake.path("live")).drain().read(),
            "hour",
            "train_id",
        )

    assert not load()
    land_file(lake, "07", {"train_id": "A"})
    land_file(lake, "07", {"train_id": "unfinished"}, suffix=".json.tmp")
    assert load() == {("07", "A"): 1}
    land_file(lake, "07", {"train_id": "A"})
    land_file(lake, "09", {"train_id": "B"})
    assert load() == {("07", "A"): 2, ("09", "B"): 1}


def test_publishing_resumes_from_checkpoint(spark, lake, tmp_path):
    frames = FileStreamSource(spark, tmp_path / "frames", schemas.FRAME_SCHEMA)
    destination = FolderTopic(spark, lake.path("published"))
    frame_body = '[{"header": {"msg_type": "0003"}, "body": {}}]'

    for frame_count in (1, 2):
        frames.add((frame_count, "m", utc_time("08:00"), frame_body))
        job = ingestion.publish_movements(
            frames.stream, destination, lake.checkpoint("publish")
        )
        assert job.drain().read().count() == frame_count
        delete_last_commit(tmp_path / "checkpoints" / "publish")
