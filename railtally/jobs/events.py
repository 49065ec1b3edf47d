"""Deduplicate repeated and corrected reports into one row per train event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from railtally.functions.reports import EVENT_KEY, is_flagged, all_not_null, report_rank
from railtally.operators.repeats import split_duplicate_candidates
from railtally.schemas import MOVEMENT_SCHEMA, MOVEMENT_FIELDS, STRING, build_schema
from railtally.sources.files import read_committed, write_atomic
from railtally.sources.keyed_table import KeyedTable, collect_date_partitions
from railtally.sources.lake import Lake

_MERGED_EVENT_SCHEMA = StructType(
    [*MOVEMENT_SCHEMA, *build_schema(corrected=BooleanType(), merge_action=STRING)]
)
_TEXT_FIELDS = tuple(
    field.name for field in _MERGED_EVENT_SCHEMA if field.dataType == STRING
)


def select_best_reports(movements: DataFrame) -> DataFrame:
    """Return the full best-ranked row for each event, with `corrected` and the event's `report_count`.

    Ties are broken on the remaining fields, so the result is deterministic across retries.
    Most events have a single report, which bypasses the shuffle.
    """
    non_key_fields = F.struct(
        *(name for name in MOVEMENT_FIELDS if name not in EVENT_KEY)
    )
    best_report = F.min(
        F.struct(report_rank().alias("rank"), non_key_fields.alias("details"))
    )
    unique_reports, duplicate_candidates = split_duplicate_candidates(
        movements.filter(all_not_null(*EVENT_KEY)).select(*MOVEMENT_FIELDS), *EVENT_KEY
    )
    return (
        duplicate_candidates.groupBy(*EVENT_KEY)
        .agg(best_report.alias("best"), F.count("*").alias("report_count"))
        .select(*EVENT_KEY, "best.details.*", "report_count")
        .unionByName(unique_reports.withColumn("report_count", F.lit(1)))
        .select(
            *MOVEMENT_FIELDS,
            is_flagged("correction_ind").alias("corrected"),
            "report_count",
        )
    )


def unidentified_reports(movements: DataFrame) -> DataFrame:
    """Return the rows that cannot be assigned to an event because a key column is null."""
    return movements.filter(~all_not_null(*EVENT_KEY)).select(*MOVEMENT_FIELDS)


def rebuild_events(lake: Lake, movements: DataFrame) -> DataFrame:
    """Write the tables `train_events` and `unidentified_reports` anew, and return the first."""
    lake.save("unidentified_reports", unidentified_reports(movements))
    return lake.save("train_events", select_best_reports(movements))


class EventTable:
    """An event table that supports upserting new reports without rewriting its history."""

    def __init__(self, lake: Lake, name: str = "merged_events") -> None:
        self._spark = lake.spark
        self._events = KeyedTable(
            lake.spark,
            lake.path(name, "events"),
            _MERGED_EVENT_SCHEMA,
            EVENT_KEY,
            "planned_timestamp",
            _TEXT_FIELDS,
        )
        self._aside = lake.path(name, "unidentified")

    def merge(self, reports: DataFrame, merge_id: str) -> None:
        """Upsert reports: insert new events, and update existing ones that have a better-ranked report.

        The first merge is the initial load, and its rows keep the `merge_action` value `unchanged`
        until a later merge updates them. Merges are atomic and idempotent. `merge_id` identifies
        the batch, for example by its hour: the unidentified rows quarantined by a merge overwrite
        those from an earlier merge with the same ID.
        """
        version = self._events.latest_version() + 1
        if version == 0:
            changes = select_best_reports(reports).withColumn(
                "merge_action", F.lit("unchanged")
            )
        else:
            existing_events = self._events.read(
                version - 1, collect_date_partitions(reports, "planned_timestamp")
            )
            changes = self._improvements(reports, existing_events)
        write_atomic(unidentified_reports(reports), f"{self._aside}/{merge_id}")
        self._events.commit(version, changes)

    def read(self) -> DataFrame:
        """Return the movement fields, `corrected` and `merge_action` for every event."""
        return self._events.read()

    def unidentified(self) -> DataFrame:
        """Return the rows quarantined by all merges, including duplicates."""
        return read_committed(self._spark, f"{self._aside}/*", MOVEMENT_SCHEMA)

    @staticmethod
    def _improvements(reports: DataFrame, existing_events: DataFrame) -> DataFrame:
        existing_ranks = existing_events.select(
            *EVENT_KEY, report_rank().alias("stored_rank")
        )
        is_new = F.col("stored_rank").isNull()
        return (
            select_best_reports(reports)
            .join(existing_ranks, list(EVENT_KEY), "left")
            .filter(is_new | (report_rank() < F.col("stored_rank")))
            .withColumn("merge_action", F.when(is_new, "inserted").otherwise("updated"))
        )
