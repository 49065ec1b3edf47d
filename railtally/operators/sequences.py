"""Order-dependent operators over the history of each key.

A window partitioned by key sorts all of a key's rows in one task, so rows are counted per key
first to detect skew. Keys up to a threshold use that plain window. A skewed key is split into
blocks of consecutive rows, which are processed independently and then merged on their boundary
rows. The merge step reads at most two rows per block, regardless of the key's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.times import time_bucket_start
from railtally.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewSplitConfig:
    """Settings for splitting keys with more than `max_rows` rows into time buckets of length `block`.

    Skewed keys are also range-partitioned evenly, so even rows sharing a timestamp can be split.
    """

    max_rows: int = 100_000
    block: timedelta = timedelta(minutes=1)

    def apply(
        self,
        df: DataFrame,
        key: str,
        time_col: str,
        regular_fn: Transform,
        skewed_fn: Transform,
    ) -> DataFrame:
        """Apply `regular_fn` to non-skewed keys and `skewed_fn` to the `blocks` of skewed keys."""
        key_counts = df.groupBy(key).count()
        skewed_keys = materialize(
            key_counts.filter(F.col("count") > self.max_rows).select(key)
        )
        if skewed_keys.isEmpty():
            return regular_fn(df)
        blocks = self.blocks(df.join(skewed_keys, key, "left_semi"), time_col)
        return regular_fn(df.join(skewed_keys, key, "left_anti")).unionByName(
            skewed_fn(blocks)
        )

    def blocks(self, df: DataFrame, time_col: str) -> DataFrame:
        """Deduplicate rows and assign each a `block`, range-partitioning on all columns from left to right."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block = F.struct(
            time_bucket_start(time_col, self.block).alias("slot"),
            F.spark_partition_id().alias("range"),
        )
        # Range boundaries are sampled, so materialize to give every consumer the same blocks.
        return materialize(
            df.distinct()
            .repartitionByRange(num_partitions, *df.columns)
            .withColumn("block", block)
        )


def with_next_values(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    skew_config: SkewSplitConfig = SkewSplitConfig(),
) -> DataFrame:
    """Return distinct `key` and `order_cols` rows, with a `next` struct of the key's following values.

    The first of `order_cols` must be a timestamp, and none of the columns may contain nulls.
    """
    current_values = F.struct(*order_cols)
    next_values = F.col("next")

    def lead_struct(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        fields = [F.lead(name).over(window).alias(name) for name in order_cols]
        return F.when(fields[0].isNotNull(), F.struct(*fields))

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumn("next", lead_struct(key)).filter(
            ~next_values.eqNullSafe(current_values)
        )

    def transform_skewed(skewed_df: DataFrame) -> DataFrame:
        is_first = (
            F.row_number().over(Window.partitionBy(key, "block").orderBy(*order_cols))
            == 1
        )
        with_next_df = skewed_df.withColumns(
            {"next": lead_struct(key, "block"), "opens_block": is_first}
        )
        block_ends_df = (
            with_next_df.filter(F.col("opens_block") | next_values.isNull())
            .withColumn("next_opener", lead_struct(key))
            .filter(next_values.isNull())
            .select(key, *order_cols, F.col("next_opener").alias("next"))
        )
        return block_ends_df.unionByName(
            with_next_df.filter(next_values.isNotNull()).select(block_ends_df.columns)
        )

    return skew_config.apply(
        df.select(key, *order_cols),
        key,
        order_cols[0],
        transform_regular,
        transform_skewed,
    )


def runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    skew_config: SkewSplitConfig = SkewSplitConfig(),
) -> DataFrame:
    """Collapse each key's distinct rows, ordered by time and then value, into runs of equal values.

    The three columns must not contain nulls. Returns the key, the value, `started_at`, `ended_at`,
    `row_count` and `next_value`, which is null for the key's last run.
    """
    is_run_end = ~F.col("next_value").eqNullSafe(F.col(value_col))

    def compute_runs(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        """Keep the last row of each run, deriving the run's start from the previous run's last row."""
        window = Window.partitionBy(*partition_cols).orderBy(time_col, value_col)
        run_ends_df = input_df.withColumns(
            {
                "position": F.dense_rank().over(window).cast("long"),
                "first_time": F.first(time_col).over(window),
                "next_time": F.lead(time_col).over(window),
                "next_value": F.lead(value_col).over(window),
            }
        ).filter(is_run_end)
        prev_position = F.lag("position", default=0).over(window)
        return run_ends_df.select(
            key,
            value_col,
            F.coalesce(F.lag("next_time").over(window), "first_time").alias(
                "started_at"
            ),
            F.col(time_col).alias("ended_at"),
            (F.col("position") - prev_position).alias("row_count"),
            "next_value",
            ((prev_position == 0) | F.isnull("next_value")).alias("at_border"),
        )

    def transform_skewed(skewed_df: DataFrame) -> DataFrame:
        block_runs_df = compute_runs(skewed_df, key, "block")
        key_window = Window.partitionBy(key).orderBy("started_at", value_col)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        merged_df = (
            block_runs_df.filter("at_border")
            .withColumn(
                "next_value",
                F.coalesce("next_value", F.lead(value_col).over(key_window)),
            )
            .withColumn("run", F.count_if(is_run_end).over(preceding_window))
            .groupBy(key, value_col, "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("row_count").alias("row_count"),
                F.max(F.when(is_run_end, F.col("next_value"))).alias("next_value"),
            )
        )
        return merged_df.drop("run").unionByName(
            block_runs_df.filter("NOT at_border").drop("at_border")
        )

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        return compute_runs(regular_df, key).drop("at_border")

    return skew_config.apply(
        df.select(key, time_col, value_col),
        key,
        time_col,
        transform_regular,
        transform_skewed,
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's `started_at`..`ended_at` intervals that overlap or are at most `max_gap` apart.

    `agg_exprs` are evaluated over each group of merged intervals. Pre-aggregate individual events to
    one interval per time bucket of length `max_gap`: no bucket can contain a larger gap, and each key
    then has one row per bucket regardless of its event count, so no skew handling is needed.
    """
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    return (
        spans.withColumn(
            "after_gap", F.col("started_at") > prev_max_end + F.lit(max_gap)
        )
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy(key, "span")
        .agg(*bounds, *agg_exprs)
        .drop("span")
    )
