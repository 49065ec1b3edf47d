"""Upserts and deletes on date-partitioned Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally import storage
from railtally.operators.joined_texts import join_texts, split_texts
from railtally.schemas import empty_dataframe
from railtally.scratch import ScratchSpace

TOMBSTONE_COLUMN = "_removed"

_DATE_COLUMN = "date"
_MANIFEST_FILE = "_dates.json"
_VERSIONS_PER_FOLDER = 100


def collect_date_partitions(df: DataFrame, timestamp_col: Column | str) -> set[str]:
    """Collect the date partitions of `timestamp_col`. The result scales with the time range, not the row count."""
    return {
        date
        for (date,) in df.select(_partition_date(timestamp_col)).distinct().collect()
    }


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, copy-on-write table with one row per key. Key comparison is null-safe.

    Rows are partitioned by the UTC date of the `dated_by` column, which must never change for a key.
    Versions are numbered consecutively from 0. Each rewrites only the changed partitions and stores
    a manifest of all current partition paths. A version is visible only once committed, so retrying
    after a crash is safe. The table supports concurrent readers, but only one writer at a time.

    The `short_texts` columns are packed into one for the shuffle and sort, but stored separately.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...]
    dated_by: str
    short_texts: tuple[str, ...] = ()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        for generation_dir in reversed(
            storage.glob(self.spark, f"{self.folder}/generation-*")
        ):
            if committed_dirs := storage.list_committed_dirs(
                self.spark, f"{generation_dir}/version-*"
            ):
                return int(committed_dirs[-1].split("/")[-2].removeprefix("version-"))
        return -1

    def read(
        self, version: int | None = None, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). `dates` prunes partitions before file listing."""
        manifest = self._listing(self.latest_version() if version is None else version)
        return self._scan(
            path for date, path in manifest.items() if dates is None or date in dates
        )

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, which must have one row per key. Rows flagged in `TOMBSTONE_COLUMN` are deleted."""
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else F.lit(False)
        )
        changes_df = changes_df.select(
            *self.schema.names, is_deleted.alias(TOMBSTONE_COLUMN)
        )
        manifest = self._listing(version - 1)
        stale_paths = []
        with ScratchSpace() as scratch, storage.sealed_attempt(
            self.spark, self._version(version)
        ) as attempt_dir:
            if manifest:
                changes_df = scratch.table(changes_df)
                stale_paths = [
                    manifest.pop(date)
                    for date in collect_date_partitions(changes_df, self.dated_by)
                    & set(manifest)
                ]
            retained_df = self._scan(stale_paths)
            if stale_paths:
                retained_df = retained_df.join(
                    changes_df, self._same_key(retained_df, changes_df), "left_anti"
                )
            (
                retained_df.unionByName(
                    changes_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
                )
                .withColumn(_DATE_COLUMN, _partition_date(self.dated_by))
                .transform(join_texts, self.short_texts)
                .hint("rebalance", _DATE_COLUMN)
                .sortWithinPartitions(_DATE_COLUMN)
                .transform(split_texts, self.short_texts)
                .select(*self.schema.names, _DATE_COLUMN)
                .write.parquet(attempt_dir, partitionBy=_DATE_COLUMN)
            )
            for partition_dir in storage.glob(
                self.spark, f"{attempt_dir}/{_DATE_COLUMN}=*"
            ):
                date = partition_dir.rpartition("=")[2]
                manifest[date] = (
                    f"{attempt_dir.removeprefix(self.folder)}/{_DATE_COLUMN}={date}"
                )
            storage.write_text(
                self.spark, f"{attempt_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df` with `new_df`, rewriting only the partitions where they differ."""
        row_struct = F.struct(*self.schema.names)
        before_df = old_df.select(row_struct.alias("before"))
        after_df = new_df.select(row_struct.alias("after"))
        join_condition = self._same_key(F.col("before"), F.col("after"))
        self.commit(
            version,
            after_df.join(before_df, join_condition, "full")
            .filter(~F.col("after").eqNullSafe(F.col("before")))
            .select(
                F.coalesce("after", "before").alias("row"),
                F.isnull("after").alias(TOMBSTONE_COLUMN),
            )
            .select("row.*", TOMBSTONE_COLUMN),
        )

    def _version(self, version: int) -> str:
        return f"{self.folder}/generation-{version // _VERSIONS_PER_FOLDER:010d}/version-{version:012d}"

    def _listing(self, version: int) -> dict[str, str]:
        """Load a version's manifest, which maps each date to its partition path relative to the table root."""
        if version < 0:
            return {}
        committed_dirs = storage.list_committed_dirs(self.spark, self._version(version))
        if not committed_dirs:
            raise FileNotFoundError(f"{self.folder} lacks version {version}")
        return json.loads(
            storage.read_text(self.spark, f"{committed_dirs[0]}/{_MANIFEST_FILE}")
        )

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        partition_dirs = [f"{self.folder}{path}" for path in relative_paths]
        if not partition_dirs:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)

    def _same_key(
        self, left: DataFrame | Column, right: DataFrame | Column
    ) -> list[Column]:
        return [left[name].eqNullSafe(right[name]) for name in self.key]


def _partition_date(timestamp_col: Column | str) -> Column:
    return F.coalesce(F.to_date(timestamp_col).cast("string"), F.lit("none"))
