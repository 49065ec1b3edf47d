"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command prints its report. It exits with status 1 if the report shows a problem, such as a
rejected hourly partition or a failed test.
"""

from __future__ import annotations

import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railtally.ingest.messages import decode_movements
from railtally.jobs import backfill, companies, events, refresh
from railtally.jobs.compaction import compact_hours
from railtally.jobs.daily_summary import DailySummary
from railtally.jobs.feed_to_table import run_dashboard_pipeline
from railtally.plans.catalog import all_queries
from railtally.quality import data_tests
from railtally.quality.freshness import (
    read_latest_date_partition,
    check_source_freshness,
)
from railtally.reporting import dashboard, views
from railtally.reporting.estimates import HourlyTrainSketches
from railtally.reporting.fact import Fact
from railtally.scratch import materialize
from railtally.session import start_session
from railtally.sources.company_csv import read_company_file
from railtally.sources.hours import HourPartition, is_in_hours
from railtally.sources.lake import Lake
from railtally.sources.topics import FlushPolicy, FolderTopic, Topic, open_topic
from railtally.streaming import dashboards, ingestion, landing
from railtally.streaming.feed_monitor import feed_health
from railtally.streaming.job import StreamJob
from railtally.streaming.overdue import overdue_alerts
from railtally.streaming.running_times import running_times
from railtally.streaming.sessions import train_sessions


class LiveTable(NamedTuple):
    """A streaming job factory and its inputs: typed movements or raw messages, and optionally companies."""

    start: Callable[..., StreamJob]
    typed: bool = False
    with_companies: bool = False


LIVE_TABLES = {
    "quarantine": LiveTable(ingestion.quarantine_messages),
    "distinct-reports": LiveTable(ingestion.deduplicate_reports),
    "status-counts": LiveTable(dashboards.hourly_status_counts),
    "fact": LiveTable(ingestion.feed_fact, with_companies=True),
    "never-late": LiveTable(dashboards.never_late_trains, with_companies=True),
    "punctuality": LiveTable(
        dashboards.sliding_punctuality, typed=True, with_companies=True
    ),
    "positions": LiveTable(dashboards.train_positions, typed=True),
    "sessions": LiveTable(train_sessions, typed=True),
    "running-times": LiveTable(running_times, typed=True),
    "overdue": LiveTable(overdue_alerts, typed=True),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ADDRESS_HELP = "kafka://host:port/topic, or a folder of Parquet files"
OPTIONS = {
    "--lake": dict(
        required=True, help="root folder of the zones, tables and checkpoints"
    ),
    "--database": dict(default="rail", help="catalog database of the lake's tables"),
    "--frames": dict(
        required=True, help=f"where feed frames come from: {_ADDRESS_HELP}"
    ),
    "--topic": dict(required=True, help=f"the movement topic: {_ADDRESS_HELP}"),
    "--kafka-option": dict(
        nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    ),
    "--flush-records": dict(
        type=int, default=FlushPolicy.records, help="records that start a batch"
    ),
    "--flush-seconds": dict(
        type=int, default=FlushPolicy.seconds, help="longest wait for a batch"
    ),
    "--strict-flushes": dict(
        action="store_true", help="cut a backlog by both limits too"
    ),
    "--follow": dict(
        action="store_true", help="run until interrupted, not just until caught up"
    ),
    "--date": dict(
        required=True, type=date.fromisoformat, help="UTC date, as YYYY-MM-DD"
    ),
    "--hour": dict(
        required=True, type=int, choices=range(24), metavar="HH", help="UTC hour"
    ),
    "--csv": dict(required=True, help="the company list, with a header line"),
    "--today": dict(
        type=date.fromisoformat, help="fix the day that recent days count back from"
    ),
    "--as-of": dict(
        type=_parse_timestamp, action="append", default=[], help="check at this time"
    ),
    "--data": dict(required=True, help="folder of a recorded dataset"),
    "--output": dict(
        help="write the whole report to this new Parquet folder instead of printing"
    ),
    "--show": dict(type=int, default=50, metavar="ROWS", help="how many rows to print"),
    "table": dict(choices=sorted(LIVE_TABLES)),
    "statement": dict(help="a query over the schemas staging and reporting"),
    "name": dict(
        choices=sorted(all_queries()), metavar="name", help="one of: %(choices)s"
    ),
}
_LAKE_OPTIONS = ("--lake", "--database")
_HOUR_OPTIONS = (*_LAKE_OPTIONS, "--date", "--hour")
_STREAM_OPTIONS = (
    *_LAKE_OPTIONS,
    "--kafka-option",
    "--flush-records",
    "--flush-seconds",
    "--follow",
)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Convert feed frames to movement messages with London local timestamps and publish them."""
    frames_topic = _open_topic(spark, args, args.frames)
    movements_topic = _open_topic(spark, args, args.topic)
    checkpoint = _open_lake(spark, args).checkpoint("publish")
    _run_stream_job(
        ingestion.publish_movements(frames_topic.frames(), movements_topic, checkpoint),
        args,
        frames_topic,
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write topic records to the raw zone as NDJSON, partitioned by event hour."""
    lake = _open_lake(spark, args)
    topic = _open_topic(spark, args, args.topic)
    inputs = (topic.messages(), lake.raw, lake.checkpoint("land"))
    if args.strict_flushes:
        job = landing.land_in_strict_flushes(*inputs, topic.flush)
    else:
        job = landing.land_messages(*inputs)
    if args.follow and isinstance(topic, FolderTopic):
        job.follow_flushes(_create_stop_event(), topic.is_flush_due)
    else:
        _run_stream_job(job, args, topic)


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse one raw hourly partition into typed rows in the processed zone."""
    lake = _open_lake(spark, args)
    refresh.transform_hours(lake, _parse_hours(args))
    return refresh.compute_load_statistics(lake.processed.rows(_parse_hours(args)))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one hour of the movements table from the processed zone."""
    lake = _open_lake(spark, args)
    return refresh.load_hours(lake.processed.rows(_parse_hours(args)), lake.movements)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transform, validate and load one hourly partition."""
    return refresh.refresh_hours(_open_lake(spark, args), _parse_hours(args))


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh every hourly partition that has unprocessed files."""
    return refresh.refresh_stale_hours(_open_lake(spark, args))


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the table from the entire raw zone, moving misplaced records to the correct partition."""
    return backfill.backfill(_open_lake(spark, args))


def _run_dashboard_pipeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process new frames end to end and report punctuality per hour and company."""
    frames = open_topic(
        spark, args.frames, kafka_options=dict(args.kafka_option)
    ).frames()
    return run_dashboard_pipeline(_open_lake(spark, args), frames)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files in one raw hourly partition."""
    lake = _open_lake(spark, args)
    return compact_hours(lake, lake.raw.lines(_parse_hours(args)))


def _update_derived_tables(spark: SparkSession, args: Namespace) -> None:
    """Update the event table, daily summary and train sketches from one hourly partition."""
    lake = _open_lake(spark, args)
    movements = lake.movements.read()
    hour_movements = movements.filter(is_in_hours(_parse_hours(args)))
    events.EventTable(lake).merge(
        hour_movements, merge_id=f"{args.date}-{args.hour:02d}"
    )
    DailySummary(lake).replace_hours(movements, hour_movements)
    HourlyTrainSketches(lake).store(hour_movements)


def _load_companies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the operating company table from a CSV file."""
    return companies.load_companies(
        _open_lake(spark, args), read_company_file(spark, args.csv)
    )


def _build_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the staging and reporting views."""
    views.publish_views(_open_lake(spark, args), args.today)
    return views.view_row_counts(spark)


def _describe_views(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every view column with its type, description and null statistics."""
    views.publish_if_absent(_open_lake(spark, args))
    return views.build_data_dictionary(spark)


def _build_cube(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cube of dashboard metrics for every combination of filters."""
    lake = _open_lake(spark, args)
    fact = Fact(lake.movements.read(), lake.companies.read())
    lake.save("punctuality_cube", dashboard.punctuality_cube(fact))


def _run_data_tests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the declared data tests."""
    lake = _open_lake(spark, args)
    return data_tests.check_staging(lake.movements.read(), lake.companies.read())


def _check_freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the age of the latest event in the movements table."""
    return check_source_freshness(
        read_latest_date_partition(_open_lake(spark, args).movements), args.as_of
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the views."""
    lake = _open_lake(spark, args)
    if args.today:
        return views.run_query_with_model_ctes(lake, args.statement, args.today)
    views.publish_if_absent(lake)
    return views.run_query(spark, args.statement)


def _update_live_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream updates from the topic into a live table."""
    lake = _open_lake(spark, args)
    topic = _open_topic(spark, args, args.topic)
    table = LIVE_TABLES[args.table]
    stream = decode_movements(topic.messages()) if table.typed else topic.messages()
    inputs = [stream, lake.companies.read()] if table.with_companies else [stream]
    return _run_stream_job(
        table.start(*inputs, lake.path("live", args.table)), args, topic
    ).read()


def _live_load(spark: SparkSession, args: Namespace) -> None:
    """Append raw files to a live copy of the movements table as they arrive."""
    lake = _open_lake(spark, args)
    _run_stream_job(
        ingestion.load_raw_files(lake.raw, lake.path("live", "movements")), args
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the feed's five-minute health metrics."""
    frames_topic = _open_topic(spark, args, args.frames)
    job = feed_health(
        frames_topic.frames(), _open_lake(spark, args).path("live", "feed")
    )
    return _run_stream_job(job, args, frames_topic).read()


def _run_named_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a recorded dataset."""
    return all_queries()[args.name](spark, args.data)


class Command(NamedTuple):
    """A subcommand's handler, its options, and a SQL predicate that matches failure rows in its report."""

    run: Callable[[SparkSession, Namespace], DataFrame | None]
    options: Sequence[str]
    problem: str | None = None


COMMANDS = {
    "publish": Command(_publish, ("--frames", "--topic", *_STREAM_OPTIONS)),
    "land": Command(_land, ("--topic", *_STREAM_OPTIONS, "--strict-flushes")),
    "transform": Command(_transform, _HOUR_OPTIONS),
    "load": Command(_load, _HOUR_OPTIONS, "outcome = 'rejected'"),
    "refresh": Command(_refresh, _HOUR_OPTIONS, "outcome = 'rejected'"),
    "catch-up": Command(_catch_up, _LAKE_OPTIONS, "outcome = 'rejected'"),
    "backfill": Command(_backfill, _LAKE_OPTIONS),
    "feed-to-dashboard": Command(
        _run_dashboard_pipeline, ("--frames", "--kafka-option", *_LAKE_OPTIONS)
    ),
    "compact": Command(_compact, _HOUR_OPTIONS),
    "derive": Command(_update_derived_tables, _HOUR_OPTIONS),
    "load-companies": Command(_load_companies, ("--csv", *_LAKE_OPTIONS)),
    "build-models": Command(_build_models, (*_LAKE_OPTIONS, "--today")),
    "describe": Command(_describe_views, _LAKE_OPTIONS),
    "build-cube": Command(_build_cube, _LAKE_OPTIONS),
    "test": Command(_run_data_tests, _LAKE_OPTIONS, "status = 'fail'"),
    "freshness": Command(
        _check_freshness, (*_LAKE_OPTIONS, "--as-of"), "status = 'error'"
    ),
    "sql": Command(_run_sql, ("statement", *_LAKE_OPTIONS, "--today")),
    "live": Command(_update_live_table, ("table", "--topic", *_STREAM_OPTIONS)),
    "live-load": Command(_live_load, (*_LAKE_OPTIONS, "--flush-seconds", "--follow")),
    "monitor": Command(_monitor, ("--frames", *_STREAM_OPTIONS)),
    "query": Command(_run_named_query, ("name", "--data")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    command = COMMANDS[args.command]
    report = command.run(start_session(f"railtally {args.command}"), args)
    if report is None:
        return 0
    if command.problem:
        report = materialize(report)
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.show, truncate=False)
    return int(bool(command.problem) and not report.filter(command.problem).isEmpty())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="railtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in (*command.options, "--output", "--show"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _parse_hours(args: Namespace) -> list[HourPartition]:
    return [HourPartition.parse(args.date.isoformat(), args.hour)]


def _open_topic(spark: SparkSession, args: Namespace, address: str) -> Topic:
    flush_policy = FlushPolicy(args.flush_records, args.flush_seconds)
    return open_topic(spark, address, flush_policy, dict(args.kafka_option))


def _run_stream_job(
    job: StreamJob, args: Namespace, source: Topic | None = None
) -> StreamJob:
    if not args.follow:
        return job.drain()
    return job.follow(
        _create_stop_event(), source.poll_seconds if source else args.flush_seconds
    )


def _create_stop_event() -> Event:
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event
