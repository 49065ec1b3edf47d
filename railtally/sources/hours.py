"""UTC hour partitions, the unit in which movements are stored, refreshed and overwritten."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import storage
from railtally.schemas import HOUR_COLUMNS

HOUR_PARTITION_GLOB = "dt=####-##-##/hour=##".replace("#", "[0-9]")


class HourPartition(NamedTuple):
    """An hour partition, with `dt` as YYYY-MM-DD and `hour` as two digits."""

    dt: str
    hour: str

    @classmethod
    def parse(cls, date: str, hour: str | int) -> HourPartition:
        """Validate a user-supplied date and hour, and zero-pad them to match the partition paths."""
        start = datetime.strptime(f"{date} {hour}", "%Y-%m-%d %H")
        return cls(start.date().isoformat(), f"{start.hour:02d}")

    @classmethod
    def of_folder(cls, path: str) -> HourPartition:
        """Parse the partition from the last two segments of a directory path."""
        return cls(*(segment.partition("=")[2] for segment in path.split("/")[-2:]))

    @property
    def folder(self) -> str:
        """The partition's path relative to the zone root."""
        return f"dt={self.dt}/hour={self.hour}"


def collect_hour_partitions(df: DataFrame) -> list[HourPartition]:
    """Collect the distinct hour partitions in `df`. The result scales with the time range, not the row count."""
    return sorted(
        HourPartition(*row) for row in df.select(*HOUR_COLUMNS).distinct().collect()
    )


def is_in_hours(hours: Sequence[HourPartition]) -> Column:
    """Build a filter on `dt` and `hour`. The separate `dt` predicate can be pushed down to the metastore."""
    return F.col("dt").isin(sorted({partition.dt for partition in hours})) & F.concat(
        *HOUR_COLUMNS
    ).isin([partition.dt + partition.hour for partition in hours])


def list_hour_partition_dirs(
    spark: SparkSession, root: str, hours: Sequence[HourPartition] | None = None
) -> list[str]:
    """List the existing partition directories under `root` for `hours` (default: all)."""
    patterns = (
        [HOUR_PARTITION_GLOB]
        if hours is None
        else sorted({partition.folder for partition in hours})
    )
    return [
        path
        for pattern in patterns
        for path in storage.glob(spark, f"{root}/{pattern}")
    ]


def with_hour_from_path(df: DataFrame) -> DataFrame:
    """Add string columns `dt` and `hour`, parsed from the partition directories in `file_path`."""

    def extract_partition_value(levels_up: int) -> Column:
        segment = F.substring_index(
            F.substring_index("file_path", "/", -1 - levels_up), "/", 1
        )
        return F.substring_index(segment, "=", -1)

    return df.withColumns(
        {"dt": extract_partition_value(2), "hour": extract_partition_value(1)}
    )
