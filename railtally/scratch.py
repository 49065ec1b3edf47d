"""Intermediate results materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railtally import storage
from railtally.session import is_local

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railtally-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique directory under the scratch root. It is deleted when the application exits."""
    fs, path = storage.hadoop_path(
        spark, f"{get_scratch_root(spark)}/railtally-{uuid4().hex}"
    )
    path = fs.makeQualified(path)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like `checkpoint()` and also gives the planner accurate size
    statistics, so a later join broadcasts the table if and only if it is small.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession))


class ScratchSpace:
    """Context manager for a job's temporary tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._free(len(self._folders))

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new scratch table."""
        scratch_dir = create_scratch_dir(df.sparkSession)
        self._folders.append((df.sparkSession, scratch_dir))
        return _write_and_read_back(df, scratch_dir)

    def supersede(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for a loop's next iteration and delete all earlier scratch tables."""
        materialized_df = self.table(df)
        self._free(len(self._folders) - 1)
        return materialized_df

    def _free(self, num_tables: int) -> None:
        for spark, scratch_dir in self._folders[:num_tables]:
            fs, path = storage.hadoop_path(spark, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)
        del self._folders[:num_tables]


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Default to eager shuffle cleanup. A materialized step's shuffle files are never reread, so don't wait for GC."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
