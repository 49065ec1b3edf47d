"""Spark session settings that the library depends on."""

from __future__ import annotations

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Dates, hour partitions and timestamps without an offset are all UTC.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys are legal JSON and must not invalidate the whole frame; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These don't affect results, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Parquet has no usable statistics for the default INT96, so timestamp filters couldn't skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports compress so well that a 1 MB shuffle partition is too much work for a single core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Each Arrow batch sent to Python is held in several off-heap copies, and wide rows would make it large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Streams accept arbitrarily late data, so their state must be kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Sorting this many narrow rows takes about 50 MB.
ROWS_PER_TASK = 500_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in (PREFERRED_SETTINGS | _get_sizing_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def start_session(app_name: str = "railtally") -> SparkSession:
    """Get or create a configured session. The master and resources come from spark-submit."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and gives each task at most about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // ROWS_PER_TASK))


def _get_sizing_settings(spark: SparkSession) -> dict[str, str]:
    parallelism = str(max(8, spark.sparkContext.defaultParallelism))
    # Use one listing task per core rather than one for each of thousands of hour partitions.
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    if is_local(spark):
        # A stream opens one state store per partition, so the default of 200 is excessive on one machine.
        settings["spark.sql.shuffle.partitions"] = parallelism
    return settings
