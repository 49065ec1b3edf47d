"""Output sinks for streaming jobs.

Each job stores its checkpoint and tables in one directory. The micro-batch ID is used as the
table version, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from railtally.schemas import TIMESTAMP, build_schema
from railtally.scratch import ScratchSpace
from railtally.sources.files import (
    parquet_sink,
    read_parquet_sink,
    read_committed,
    write_atomic,
)
from railtally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from railtally.streaming.job import StreamJob

# An immutable per-key timestamp that determines the date partition of the key's rows.
PARTITION_TIME_COLUMN = "home_at"


def append_rows(df: DataFrame, job_dir: str, *partition_cols: str) -> StreamJob:
    """Append a stream's rows to a Parquet table."""
    table_path = f"{job_dir}/table"
    writer = parquet_sink(df, table_path, f"{job_dir}/checkpoint", partition_cols)
    return StreamJob(
        [writer], lambda: read_parquet_sink(df.sparkSession, table_path, df.schema)
    )


def append_updates(agg_df: DataFrame, job_dir: str) -> StreamJob:
    """Append the updates emitted by a streaming aggregation, writing one directory per micro-batch."""
    spark = agg_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_atomic(batch_df, f"{job_dir}/table/batch-{batch_id}")

    writer = _update_mode_writer(agg_df, job_dir).foreachBatch(write_batch)
    return StreamJob(
        [writer],
        lambda: read_committed(spark, f"{job_dir}/table/batch-*", agg_df.schema),
    )


def aggregate_with_partition_time(
    df: DataFrame, key_cols: Sequence[str], time_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key, adding `PARTITION_TIME_COLUMN`: the key's earliest `time_col` in its first batch.

    Batches are identified by their start times, so the system clock must not move backwards.
    Both timestamps are packed into one decimal, because `min` over a struct would sort all rows.
    """
    multiplier = F.lit(Decimal(10**20))
    offset = F.lit(Decimal(10**19))
    batch_prefix = F.unix_millis("batch_time").cast("decimal(15)") * multiplier
    encoded_time = (
        F.min(batch_prefix + F.coalesce(F.unix_micros(time_col) + offset, F.lit(0)))
        % multiplier
    )
    partition_time = F.when(
        encoded_time > 0, F.timestamp_micros((encoded_time - offset).cast("long"))
    ).alias(PARTITION_TIME_COLUMN)
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(*agg_exprs, partition_time)
    )


def open_time_partitioned_table(
    spark: SparkSession, table_path: str, schema: StructType, *key_cols: str
) -> KeyedTable:
    """Open a keyed table with `schema` plus `PARTITION_TIME_COLUMN`, partitioned by that column's date."""
    return KeyedTable(
        spark,
        table_path,
        StructType([*schema, *build_schema(**{PARTITION_TIME_COLUMN: TIMESTAMP})]),
        key_cols,
        PARTITION_TIME_COLUMN,
    )


def upsert_rows(
    agg_df: DataFrame,
    job_dir: str,
    *key_cols: str,
    dated_by: str = PARTITION_TIME_COLUMN,
) -> StreamJob:
    """Upsert a streaming aggregation into a table, writing only the date partitions that each batch changes."""
    schema = agg_df.drop(TOMBSTONE_COLUMN).schema
    table = KeyedTable(
        agg_df.sparkSession, f"{job_dir}/table", schema, key_cols, dated_by
    )
    writer = _update_mode_writer(agg_df, job_dir).foreachBatch(
        lambda batch_df, version: table.commit(version, batch_df)
    )
    return StreamJob([writer], lambda: table.read().drop(PARTITION_TIME_COLUMN))


def merge_batches(
    df: DataFrame,
    job_dir: str,
    summarize_batch: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Reduce each micro-batch with `summarize_batch`, then pass the summary and version to `merge_batch`.

    Use this for results that late data can retract. Spark's built-in session windows and outer joins
    emit only final rows, and finalize them by dropping data that arrives behind the watermark.
    """

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with ScratchSpace() as scratch:
            merge_batch(scratch.table(summarize_batch(batch_df)), version)

    return _update_mode_writer(df, job_dir).foreachBatch(write_batch)


def merge_batches_with_partition_time(
    df: DataFrame,
    job_dir: str,
    key_col: str,
    time_col: str,
    summarize_batch: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Like `merge_batches`, but add each key's `PARTITION_TIME_COLUMN` to its summary rows.

    A new row can affect stored rows with the same key, however far apart in time. Spark's state store
    tracks each key's partition time, so `merge_batch` can prune partitions and avoid a full scan.
    """
    partition_times = aggregate_with_partition_time(df, [key_col], time_col).select(
        F.struct(key_col, PARTITION_TIME_COLUMN).alias("home")
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with ScratchSpace() as scratch:
            materialized_batch = scratch.table(batch_df)
            summary = summarize_batch(
                materialized_batch.filter(F.col("home").isNull()).drop("home")
            ).hint("rebalance")
            partition_lookup = materialized_batch.select("home").dropna()
            enriched_summary = summary.join(
                partition_lookup, F.col(key_col).eqNullSafe(F.col("home")[key_col])
            )
            merge_batch(
                scratch.table(
                    enriched_summary.select(
                        *summary.columns, f"home.{PARTITION_TIME_COLUMN}"
                    )
                ),
                version,
            )

    return _update_mode_writer(
        df.unionByName(partition_times, allowMissingColumns=True), job_dir
    ).foreachBatch(write_batch)


def _update_mode_writer(df: DataFrame, job_dir: str) -> DataStreamWriter:
    return df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
