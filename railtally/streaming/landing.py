"""Land topic messages in the raw zone.

There is no watermark, so late-arriving records are always written to their event-hour partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.ingest.messages import assign_event_hour_partitions, get_offset_columns
from railtally.operators.flushes import assign_flush_numbers
from railtally.schemas import HOUR_COLUMNS
from railtally.scratch import ScratchSpace
from railtally.sources.raw_zone import RawZone
from railtally.sources.topics import FlushPolicy
from railtally.streaming.job import StreamJob

logger = logging.getLogger(__name__)


def land_messages(
    messages: DataFrame, raw_zone: RawZone, checkpoint_dir: str
) -> StreamJob:
    """Append every parseable message to the raw zone exactly once.

    Each micro-batch is one flush, so the topic's flush policy applies while the stream is caught up,
    and a backlog is written as a few large files.
    """
    return _build_landing_job(messages, raw_zone, checkpoint_dir, raw_zone.append)


def land_in_strict_flushes(
    messages: DataFrame,
    raw_zone: RawZone,
    checkpoint_dir: str,
    policy: FlushPolicy = FlushPolicy(),
) -> StreamJob:
    """Like `land_messages`, but split a backlog into the flushes the policy would produce in real time.

    Timing uses broker timestamps. A flush opens with its first record and closes at
    `policy.records` or after `policy.seconds`, whichever comes first. It then writes one file per
    event hour, with the flush identified in the file name. Timestamp ties are broken by partition
    and then offset, so replays are deterministic.
    """
    flush_interval = timedelta(seconds=policy.seconds)
    opened_at = F.min("broker_time").over(Window.partitionBy("flush_no"))

    def append_batch(lines: DataFrame, batch_key: str) -> int:
        batch_id = F.lit(batch_key.rpartition("/")[2])
        file_prefix = F.format_string(
            "flush-%s-%s-%s", F.unix_millis(opened_at), batch_id, "flush_no"
        )
        with ScratchSpace() as scratch:
            pending_lines = scratch.table(lines)
            offset_key = F.struct(*get_offset_columns(lines))
            numbered_lines = assign_flush_numbers(
                pending_lines,
                "broker_time",
                offset_key,
                policy.records,
                flush_interval,
                scratch,
            )
            return raw_zone.append(numbered_lines, batch_key, file_prefix)

    return _build_landing_job(messages, raw_zone, checkpoint_dir, append_batch)


def build_flush_report(
    raw_lines: DataFrame, policy: FlushPolicy = FlushPolicy()
) -> DataFrame:
    """Summarize each strict flush from its files: record count, event-hour count and close reason."""

    def extract_filename_field(group_index: int) -> Column:
        return F.regexp_extract(
            "file_path", r"/flush-(-?\w+)-(\d+)-(\d+)-[^/]*$", group_index
        ).try_cast("long")

    return (
        raw_lines.groupBy(*HOUR_COLUMNS, "file_path")
        .count()
        .groupBy(
            extract_filename_field(2).alias("batch_id"),
            extract_filename_field(3).alias("flush_no"),
            F.timestamp_millis(extract_filename_field(1)).alias("opened_at"),
        )
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct(*HOUR_COLUMNS).alias("hour_count"),
        )
        .filter(F.col("flush_no").isNotNull())
        .withColumn(
            "closed_by",
            F.when(F.col("record_count") == policy.records, "size").otherwise("time"),
        )
    )


def _build_landing_job(
    messages: DataFrame,
    raw_zone: RawZone,
    checkpoint_dir: str,
    append_batch: Callable[[DataFrame, str], int],
) -> StreamJob:
    def write_batch(lines: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also changes the query ID, so the pair stays unique.
        query_id = raw_zone.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        file_count = append_batch(lines, f"{query_id}/{batch_id}")
        logger.info(
            "batch %d landed %d files under %s", batch_id, file_count, raw_zone.root
        )

    writer = assign_event_hour_partitions(messages).writeStream.option(
        "checkpointLocation", checkpoint_dir
    )
    return StreamJob([writer.foreachBatch(write_batch)], raw_zone.lines)
