"""End-to-end pipeline from the live feed to the movements table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.jobs.refresh import refresh_stale_hours
from railtally.reporting.dashboard import status_counts
from railtally.reporting.fact import Fact
from railtally.schemas import HOUR_COLUMNS
from railtally.sources.lake import Lake
from railtally.sources.topics import FolderTopic, Topic
from railtally.streaming.ingestion import publish_movements
from railtally.streaming.landing import land_messages


def run_table_pipeline(
    lake: Lake, frames: DataFrame, topic: Topic | None = None
) -> DataFrame:
    """Publish, land, transform and load all available frames in a stream, and return the refresh runs.

    Each stage tracks its progress, so a rerun processes only new data and resumes a run that was
    interrupted between stages. `topic` defaults to a folder-backed topic in the lake.
    """
    topic = topic or FolderTopic(lake.spark, lake.path("topic"))
    publish_movements(frames, topic, lake.checkpoint("publish")).drain()
    land_messages(topic.messages(), lake.raw, lake.checkpoint("land")).drain()
    return refresh_stale_hours(lake)


def run_dashboard_pipeline(
    lake: Lake, frames: DataFrame, topic: Topic | None = None
) -> DataFrame:
    """Run the table pipeline, then return the fact table's status counts per hour partition and company."""
    run_table_pipeline(lake, frames, topic)
    fact = Fact(lake.movements.read(), lake.companies.read())
    return fact.aggregate([*HOUR_COLUMNS, "company_name"], status_counts())
