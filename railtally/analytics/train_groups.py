"""Group trains that are linked by ID changes or knock-on delays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import (
    LATE,
    OFF_ROUTE,
    has_status,
    is_delayed_by,
    all_non_empty,
    is_valid_train_id,
)
from railtally.functions.times import time_bucket_start
from railtally.operators.graphs import connected_components
from railtally.operators.joins import join_summary
from railtally.scratch import materialize


def assign_chain_ids(movements: DataFrame) -> DataFrame:
    """Map each `train_id` of a renamed train to its `chain_id`, the lowest ID the train has had."""
    renames = movements.filter(
        is_valid_train_id("train_id") & is_valid_train_id("current_train_id")
    )
    edges = renames.select(
        F.col("train_id").alias("src"), F.col("current_train_id").alias("dst")
    )
    return connected_components(edges).toDF("train_id", "chain_id")


def build_identity_chains(movements: DataFrame) -> DataFrame:
    """Return each ID of a renamed train with its chain's ID, size and whether it was ever disrupted."""
    chain_members = assign_chain_ids(movements)
    disrupted_trains = (
        movements.filter(has_status(LATE, OFF_ROUTE))
        .select("train_id", F.lit(True).alias("disrupted"))
        .distinct()
    )
    chain_stats = (
        chain_members.join(disrupted_trains, "train_id", "left")
        .groupBy("chain_id")
        .agg(
            F.count("*").alias("chain_size"),
            (F.count("disrupted") > 0).alias("chain_disrupted"),
        )
    )
    return join_summary(chain_members, chain_stats, "chain_id").select(
        "train_id", *chain_stats.columns
    )


def find_knock_on_delay_groups(
    movements: DataFrame,
    min_delay: timedelta = timedelta(minutes=10),
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Group trains at least `min_delay` late at the same location within `max_gap` of each other.

    To avoid a pairwise self-join, reports are grouped by location into time buckets of length
    `max_gap`. All trains in a bucket are within range of each other, so each only needs an edge to
    one representative, the anchor. Anchors of adjacent buckets are connected if the buckets'
    closest reports are within `max_gap`. This yields the same connected components with at most
    two edges per report.
    """
    delayed_visits = materialize(
        movements.filter(
            is_delayed_by(min_delay) & is_valid_train_id() & all_non_empty("loc_stanox")
        )
        .groupBy(
            "loc_stanox",
            time_bucket_start("actual_timestamp", max_gap).alias("slot"),
            "train_id",
        )
        .agg(
            F.min("actual_timestamp").alias("first"),
            F.max("actual_timestamp").alias("last"),
        )
    )
    time_range_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    buckets = delayed_visits.groupBy("loc_stanox", "slot").agg(
        F.min("train_id").alias("anchor"), *time_range_aggs
    )
    previous_bucket_anchors = buckets.select(
        "loc_stanox",
        (F.col("slot") + F.lit(max_gap)).alias("slot"),
        F.col("anchor").alias("train_id"),
        "last",
    )
    edges = (
        delayed_visits.drop("first")
        .unionByName(previous_bucket_anchors)
        .transform(join_summary, buckets.drop("last"), "loc_stanox", "slot")
        .filter(F.col("first") <= F.col("last") + F.lit(max_gap))
        .select(F.col("train_id").alias("src"), F.col("anchor").alias("dst"))
    )
    trains = (
        delayed_visits.groupBy("train_id")
        .agg(*time_range_aggs)
        .join(
            connected_components(edges).toDF("train_id", "group_id"), "train_id", "left"
        )
        .withColumn("group_id", F.coalesce("group_id", "train_id"))
    )
    group_stats = trains.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.min("first").alias("group_start"),
        F.max("last").alias("group_end"),
    )
    return join_summary(trains, group_stats, "group_id").select(
        "train_id", *group_stats.columns
    )
