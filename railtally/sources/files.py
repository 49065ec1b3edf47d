"""Streaming sources, streaming sinks and atomic writes for plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from railtally import storage
from railtally.schemas import empty_dataframe

BATCH_BYTES_PER_CORE = 1 << 30


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that processes a backlog in bounded micro-batches and never skips old files."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return file_stream_reader(spark).schema(schema).parquet(path)


def parquet_sink(
    df: DataFrame, path: str, checkpoint_dir: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Return an exactly-once append writer. The sink's metadata log hides files from failed tasks."""
    writer = df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def read_parquet_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows committed by a `parquet_sink`. The result is empty before its first batch."""
    if not storage.glob(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_atomic(df: DataFrame, parent_dir: str) -> None:
    """Write `df` atomically under `parent_dir`. Readers see only the latest committed write."""
    with storage.sealed_attempt(df.sparkSession, parent_dir) as attempt_dir:
        df.write.parquet(attempt_dir)


def read_committed(
    spark: SparkSession, parent_glob: str, schema: StructType
) -> DataFrame:
    """Read the rows committed by `write_atomic` under the directories matching `parent_glob`."""
    committed_dirs = storage.list_committed_dirs(spark, parent_glob)
    return (
        spark.read.schema(schema).parquet(*committed_dirs)
        if committed_dirs
        else empty_dataframe(spark, schema)
    )
