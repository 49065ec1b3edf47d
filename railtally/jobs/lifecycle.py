"""Derive each train's lifecycle state from the feed's notices and movements.

The movements table alone cannot distinguish a cancelled train from one that was never late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from railtally.functions.reports import all_non_empty, all_not_null
from railtally.functions.times import from_epoch_millis
from railtally.ingest.feed import MOVEMENT_TYPE, parse_frame_messages
from railtally.scratch import ScratchSpace
from railtally.sources.lake import Lake

# The msg_type of each kind of notice.
ACTIVATION, CANCELLATION, REINSTATEMENT = NOTICE_TYPES = ("0001", "0002", "0005")


def rebuild_lifecycles(lake: Lake, frames: DataFrame) -> DataFrame:
    """Overwrite the `train_notices` and `train_lifecycles` tables, and return `train_lifecycles`."""
    with ScratchSpace() as scratch:
        messages = scratch.table(extract_train_messages(frames))
        lake.save(
            "train_notices",
            messages.filter(F.col("msg_type") != MOVEMENT_TYPE).drop("terminates"),
        )
        return lake.save("train_lifecycles", build_lifecycles(messages))


def extract_train_messages(frames: DataFrame) -> DataFrame:
    """Extract notices and movements with queue time and train ID (null unless a string). Notices keep their body."""
    body = F.col("message.body")
    msg_type = F.col("message.header.msg_type")
    train_id = F.try_variant_get(body, "$.train_id", "variant")
    terminated = F.try_variant_get(body, "$.train_terminated", "string")
    return (
        frames.select(F.explode(parse_frame_messages(VariantType())).alias("message"))
        .filter(msg_type.isin(MOVEMENT_TYPE, *NOTICE_TYPES))
        .select(
            msg_type.alias("msg_type"),
            from_epoch_millis(F.col("message.header.msg_queue_timestamp")).alias(
                "queued_at"
            ),
            F.when(
                F.schema_of_variant(train_id) == "STRING", train_id.cast("string")
            ).alias("train_id"),
            ((msg_type == MOVEMENT_TYPE) & (terminated == "true")).alias("terminates"),
            F.when(msg_type != MOVEMENT_TYPE, F.to_json(body)).alias("body"),
        )
    )


def build_lifecycles(messages: DataFrame) -> DataFrame:
    """Return each train's `state`, its first activation time and the latest time of each other message type.

    A cancellation takes precedence over movements unless the train is reinstated at the same time or later.
    """

    def queued_at_for(msg_type: str) -> Column:
        return F.when(F.col("msg_type") == msg_type, F.col("queued_at"))

    timestamp_aggs = {
        "activated_at": F.min(queued_at_for(ACTIVATION)),
        "cancelled_at": F.max(queued_at_for(CANCELLATION)),
        "reinstated_at": F.max(queued_at_for(REINSTATEMENT)),
        "last_movement_at": F.max(queued_at_for(MOVEMENT_TYPE)),
    }
    state = (
        F.when(
            F.coalesce(
                F.col("reinstated_at") < F.col("cancelled_at"),
                all_not_null("cancelled_at"),
            ),
            "cancelled",
        )
        .when(F.col("terminated"), "finished")
        .when(all_not_null("last_movement_at"), "started")
        .otherwise("waiting")
    )
    return (
        messages.filter(all_non_empty("train_id") & all_not_null("queued_at"))
        .groupBy("train_id")
        .agg(
            F.bool_or("terminates").alias("terminated"),
            *(agg.alias(name) for name, agg in timestamp_aggs.items()),
        )
        .select("train_id", state.alias("state"), *timestamp_aggs)
    )
