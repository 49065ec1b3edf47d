"""Delay analytics by location."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.reports import (
    LATE,
    has_status,
    all_non_empty,
    is_valid_train_id,
    all_not_null,
)
from railtally.operators.itemsets import frequent_itemsets


def find_delay_hotspots(movements: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` locations per date, ranked by the number of distinct late trains."""
    rank_window = Window.partitionBy("actual_date").orderBy(
        F.desc("late_trains"), "loc_stanox"
    )
    return (
        movements.filter(
            all_not_null("train_id", "actual_timestamp") & all_non_empty("loc_stanox")
        )
        .groupBy(
            F.to_date("actual_timestamp").alias("actual_date"), "loc_stanox", "train_id"
        )
        .agg(F.bool_or(has_status(LATE)).alias("late"))
        .groupBy("actual_date", "loc_stanox")
        .agg(F.count_if("late").alias("late_trains"), F.count("*").alias("train_count"))
        .filter(F.col("late_trains") > 0)
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select("actual_date", "day_rank", "loc_stanox", "late_trains", "train_count")
    )


def find_frequent_delay_location_sets(
    movements: DataFrame,
    min_trains: int = 3,
    min_support: Fraction = Fraction(1, 200),
    max_size: int = 3,
) -> DataFrame:
    """Find frequent itemsets of locations where the same trains are late, with their lift."""
    late_reports = movements.filter(
        has_status(LATE) & is_valid_train_id() & all_non_empty("loc_stanox")
    )
    baskets = late_reports.select(
        F.col("train_id").alias("basket"), F.col("loc_stanox").alias("item")
    )
    return frequent_itemsets(
        baskets, min_trains, min_support, max_size
    ).withColumnsRenamed({"items": "locations", "basket_count": "train_count"})
