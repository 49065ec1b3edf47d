"""Reader for a recorded dataset: a Parquet export of every pipeline stage in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.json_text import is_blank
from railtally.functions.times import hour_partition_columns
from railtally.session import configure
from railtally.sources.files import stream_parquet
from railtally.sources.hours import with_hour_from_path
from railtally.sources.lake import Lake

TABLE_SCHEMAS = {
    "feed_frames": schemas.FRAME_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "raw_lines": schemas.RAW_LINE_SCHEMA,
    "processed_movements": schemas.PROCESSED_MOVEMENT_SCHEMA,
    "movements": schemas.MOVEMENT_SCHEMA,
    "operating_companies": schemas.COMPANY_SCHEMA,
    "company_csv_lines": schemas.CSV_LINE_SCHEMA,
    "refresh_runs": schemas.REFRESH_REQUEST_SCHEMA,
}


class Dataset:
    """Reads `<folder>/<table>.parquet`, which may be a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Replay a table as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name]
        )

    def raw_lines(self) -> DataFrame:
        """Read the recorded raw zone exactly as `RawZone.lines` would return it."""
        lines_df = _filter_partition_files(self.read("raw_lines"), "raw", "json")
        return lines_df.filter(~is_blank(F.col("line_text")))

    def processed_rows(self) -> DataFrame:
        """Read the recorded processed zone exactly as `ProcessedZone.rows` would return it."""
        return _filter_partition_files(
            self.read("processed_movements"), "processed", "parquet"
        )

    def restore_raw_zone(self, lake: Lake) -> None:
        """Write the recorded raw lines, unchanged, as NDJSON files in the lake's hour partitions."""
        lake.raw.append(self.raw_lines(), batch="restore")

    def restore_movements(self, lake: Lake) -> None:
        """Load the recorded movements into the lake's table. Null timestamps get null partition values."""
        lake.movements.replace(
            self.read("movements").withColumns(
                hour_partition_columns("actual_timestamp")
            )
        )

    def attach_tables(self, lake: Lake, *table_names: str) -> None:
        """Register recorded tables in the lake's database without copying their data."""
        for table_name in table_names:
            lake.attach(table_name, self.path(table_name), TABLE_SCHEMAS[table_name])


def _filter_partition_files(df: DataFrame, zone: str, extension: str) -> DataFrame:
    path_regex = rf"\A{zone}/dt=\d{{4}}-\d\d-\d\d/hour=\d\d/[^/]*\.{extension}\z"
    return with_hour_from_path(df.filter(F.col("file_path").rlike(path_regex)))
