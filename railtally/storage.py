"""File operations on any storage Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SEALED"

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Object store calls are I/O-bound, so run them concurrently.
_MAX_CONCURRENT_CALLS = 16


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or ()
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return each matching path's modification time in epoch milliseconds, or 0 if unavailable.

    Object stores don't track directory modification times, and some report the current time instead.
    """
    fs, jvm_path = hadoop_path(spark, pattern)
    now = time.time_ns() // 1_000_000
    mtimes = {
        status.getPath().toString(): status.getModificationTime()
        for status in fs.globStatus(jvm_path) or ()
    }
    return {path: millis if millis < now else 0 for path, millis in mtimes.items()}


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path; the catalog would resolve a relative one against its own directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def publish_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename staged files to their targets and set each modification time to the publish time."""
    if not targets:
        return
    fs, _ = hadoop_path(spark, next(iter(targets)))
    path_class = getattr(spark._jvm, _HADOOP_PATH_CLASS)
    for parent_dir in {target.rpartition("/")[0] for target in targets.values()}:
        fs.mkdirs(path_class(parent_dir))

    def publish(staged_path: str) -> None:
        target = path_class(targets[staged_path])
        if not fs.rename(path_class(staged_path), target):
            raise OSError(f"could not rename {staged_path} to {targets[staged_path]}")
        fs.setTimes(target, time.time_ns() // 1_000_000, -1)

    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(publish, targets))


def touch_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Create or overwrite empty marker files, whose modification times record the latest activity."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(lambda path: write_text(spark, path), paths))


@contextmanager
def sealed_attempt(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a new attempt directory under `parent_dir`, and write its commit marker on success.

    Readers that use `list_committed_dirs` never see a partial write, and retries need no
    cleanup. Creating the marker is atomic, even on object stores.
    """
    attempt_dir = f"{parent_dir}/{time.time_ns()}-{uuid4().hex[:8]}"
    yield attempt_dir
    write_text(spark, f"{attempt_dir}/{COMMIT_MARKER}")


def list_committed_dirs(spark: SparkSession, parent_pattern: str) -> list[str]:
    """Return the latest committed attempt directory, if any, of each matching parent, ordered by parent."""
    latest_attempts = {}
    for marker_path in glob(spark, f"{parent_pattern}/*/{COMMIT_MARKER}"):
        parent_dir, attempt_id, _ = marker_path.rsplit("/", 2)
        latest_attempts[parent_dir] = f"{parent_dir}/{attempt_id}"
    return list(latest_attempts.values())
