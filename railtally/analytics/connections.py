"""Impact of delays on passenger connections."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    ARRIVAL,
    EVENT_TYPES,
    all_non_empty,
    is_valid_train_id,
    all_not_null,
    percent,
)
from railtally.operators.range_counts import count_in_range
from railtally.scratch import materialize
from railtally.session import estimate_num_tasks


def missed_connections(
    movements: DataFrame,
    min_transfer_time: timedelta = timedelta(minutes=5),
    max_transfer_time: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count scheduled and missed connections per timetable date and location.

    A connection pairs an arrival with another train's departure between `min_transfer_time` and
    `max_transfer_time` later in the public timetable. It is missed if the actual gap was less than
    `min_transfer_time`. Pairs are counted without being materialized, because their number grows
    quadratically with the stops at a busy station.
    """
    events = materialize(
        movements.filter(
            is_valid_train_id()
            & all_non_empty("loc_stanox")
            & F.col("event_type").isin(*EVENT_TYPES)
        )
        .filter(all_not_null("actual_timestamp", "gbtt_timestamp"))
        .groupBy(
            "train_id",
            "loc_stanox",
            "event_type",
            F.col("gbtt_timestamp").alias("due_at"),
        )
        .agg(F.max("actual_timestamp").alias("seen_at"))
    )
    # Offset arrivals by the minimum transfer time to get the earliest possible onward departure.
    is_arrival = F.col("event_type") == ARRIVAL
    offset_micros = F.when(
        is_arrival, min_transfer_time // timedelta.resolution
    ).otherwise(0)
    shifted_events = events.select(
        "train_id",
        "loc_stanox",
        F.to_date("due_at").alias("timetable_date"),
        is_arrival.alias("seeks"),
        (F.unix_micros("due_at") + offset_micros).alias("position"),
        (F.unix_micros("seen_at") + offset_micros).alias("value"),
    )
    count_pairs = partial(
        count_in_range,
        reach=(max_transfer_time - min_transfer_time) // timedelta.resolution,
        totals_by=["timetable_date", "loc_stanox"],
        parts=estimate_num_tasks(events.sparkSession, events.count()),
    )
    all_pair_counts = count_pairs(
        shifted_events.groupBy(shifted_events.drop("train_id").columns).count(),
        ["loc_stanox"],
    )
    same_train_counts = count_pairs(
        shifted_events.withColumn("count", F.lit(1)), ["loc_stanox", "train_id"]
    )
    return (
        all_pair_counts.unionByName(
            same_train_counts.withColumns(
                {name: -F.col(name) for name in ("pairs", "lower")}
            )
        )
        .groupBy("timetable_date", "loc_stanox")
        .agg(
            F.sum("pairs").alias("connection_count"),
            F.sum("lower").alias("missed_count"),
        )
        .filter(F.col("connection_count") > 0)
        .withColumn("pct_missed", percent("missed_count", "connection_count"))
    )
