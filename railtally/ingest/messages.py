"""Decode topic messages into records. A valid message is a single UTF-8 JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.json_text import (
    is_blank,
    is_json,
    parse_object,
    with_pushdown_barrier,
)
from railtally.functions.times import from_iso_text, hour_partition_columns
from railtally.ingest.records import parse_timestamp_fields
from railtally.schemas import MOVEMENT_FIELDS, string_schema


def get_offset_columns(messages: DataFrame) -> list[str]:
    """Return the columns that identify a message in its topic: the partition, if present, and the offset."""
    return [
        name
        for name in ("topic_partition", "message_offset")
        if name in messages.columns
    ]


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = MOVEMENT_FIELDS
) -> DataFrame:
    """Return the valid messages with `fields` added as string columns. Missing keys are null."""
    return (
        messages.withColumn("record", with_pushdown_barrier(_parse_payload(fields)))
        .filter(F.col("record").isNotNull())
        .select(*messages.columns, "record.*")
    )


def decode_movements(
    messages: DataFrame, fields: Sequence[str] = MOVEMENT_FIELDS
) -> DataFrame:
    """Decode messages as in `decode_messages`, and parse the time fields into timestamps."""
    return parse_timestamp_fields(decode_messages(messages, fields))


def assign_event_hour_partitions(messages: DataFrame) -> DataFrame:
    """Return each valid message as a single `line_text`, with its `dt` and `hour` partition values.

    Messages are partitioned by actual time, or by planned time if the actual time is missing. If the
    selected value is not a valid timestamp, the broker time is used. The line is the original
    payload, so unknown keys are preserved; any line breaks are JSON whitespace and safe to replace.
    """
    event_time_text = F.coalesce(
        F.nullif("actual_timestamp", F.lit("")), "planned_timestamp"
    )
    single_line = F.replace(
        F.replace(_payload_text(), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return (
        decode_messages(messages, ["actual_timestamp", "planned_timestamp"])
        .select(
            *get_offset_columns(messages),
            "broker_time",
            single_line.alias("line_text"),
            F.coalesce(from_iso_text(event_time_text), "broker_time").alias("filed_at"),
        )
        .withColumns(hour_partition_columns("filed_at"))
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return exactly the messages that decoding drops, with `payload_bytes` and the failure `reason`."""
    reason = (
        F.when(~F.is_valid_utf8(_payload_text()), "invalid_utf8")
        .when(_payload_text().isNull() | is_blank(_payload_text()), "empty")
        .when(is_json(_payload_text()), "not_object")
        .otherwise("invalid_json")
    )
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    return messages.filter(_parse_payload(["train_id"]).isNull()).withColumns(
        {"payload_bytes": payload_bytes, "reason": reason}
    )


def _payload_text() -> Column:
    return F.col("payload").cast("string")


def _parse_payload(fields: Sequence[str]) -> Column:
    return F.when(
        F.is_valid_utf8(_payload_text()),
        parse_object(_payload_text(), string_schema(fields)),
    )
