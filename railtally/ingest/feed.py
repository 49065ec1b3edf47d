"""Extract movement messages from feed frames.

A frame's body is a JSON array of `{"header": ..., "body": ...}` messages of several types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from railtally.functions.json_text import parse_array, to_json_with_nulls
from railtally.functions.times import LONDON, from_epoch_millis, format_local_timestamp
from railtally.schemas import MOVEMENT_FIELDS, TIME_FIELDS, build_schema, string_schema

# The msg_type of a train movement; other types report activations, cancellations, etc.
MOVEMENT_TYPE = "0003"

# Placeholder that the topic's consumers expect for a missing timestamp.
MISSING_TIME_TEXT = "None"

_HEADER_SCHEMA = string_schema(["msg_type", "msg_queue_timestamp"])


def parse_frame_messages(body_schema: DataType | None = None) -> Column:
    """Parse a frame into a message array, or null if malformed. Bodies are parsed only if a schema is given."""
    message_schema = (
        build_schema(header=_HEADER_SCHEMA)
        if body_schema is None
        else build_schema(header=_HEADER_SCHEMA, body=body_schema)
    )
    return parse_array(F.col("frame_body"), message_schema)


def is_movement(message: Column) -> Column:
    """Return whether a feed message reports a train movement."""
    return message["header"]["msg_type"] == MOVEMENT_TYPE


def explode_messages(frames: DataFrame) -> DataFrame:
    """Return one row per message of any type, with its queue time as a timestamp and a London time string."""
    messages = frames.select(
        "frame_id",
        F.posexplode(parse_frame_messages(string_schema(["train_id"]))).alias(
            "message_index", "message"
        ),
    )
    return messages.select(
        "frame_id",
        "message_index",
        "message.header.msg_type",
        "message.body.train_id",
        from_epoch_millis(F.col("message.header.msg_queue_timestamp")).alias(
            "queued_at"
        ),
    ).withColumn("queued_london", format_local_timestamp(F.col("queued_at")))


def extract_movement_bodies(
    frames: DataFrame, body_schema: DataType = string_schema(MOVEMENT_FIELDS)
) -> DataFrame:
    """Return `received_at` and `body` for each movement message whose body matches `body_schema`."""
    return (
        frames.select(
            "received_at", F.explode(parse_frame_messages(body_schema)).alias("message")
        )
        .filter(is_movement(F.col("message")) & F.col("message.body").isNotNull())
        .select("received_at", "message.body")
    )


def extract_localized_movements(
    frames: DataFrame, time_zone: str = LONDON
) -> DataFrame:
    """Return `received_at` and the movement fields as strings, with the four timestamps in local time."""
    return (
        extract_movement_bodies(frames)
        .select("received_at", "body.*")
        .withColumns({name: from_epoch_millis(F.col(name)) for name in TIME_FIELDS})
        .withColumns(
            {
                name: format_local_timestamp(F.col(name), time_zone)
                for name in TIME_FIELDS
            }
        )
        .fillna(MISSING_TIME_TEXT, list(TIME_FIELDS))
    )


def encode_messages(movements: DataFrame) -> DataFrame:
    """Serialize each movement to a UTF-8 JSON `payload` with all 29 keys, alongside its `broker_time`."""
    return movements.select(
        F.col("received_at").alias("broker_time"),
        to_json_with_nulls(F.struct(*MOVEMENT_FIELDS)).cast("binary").alias("payload"),
    )
