"""Log of refresh runs, used to find raw files that have not yet been loaded into the table."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railtally import storage
from railtally.schemas import REFRESH_RUN_SCHEMA, empty_dataframe


@dataclass(frozen=True)
class RunLog:
    """Stores one row per finished run, with its outcome and row count."""

    spark: SparkSession
    folder: str

    def append(self, runs_df: DataFrame) -> None:
        """Write runs to a unique subdirectory, since concurrent appends to a shared directory are unsafe."""
        runs_df.select(REFRESH_RUN_SCHEMA.names).write.parquet(
            f"{self.folder}/{uuid4().hex}"
        )

    def read(self) -> DataFrame:
        """Read all logged runs."""
        if not storage.glob(self.spark, self.folder):
            return empty_dataframe(self.spark, REFRESH_RUN_SCHEMA)
        return self.spark.read.schema(REFRESH_RUN_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )
