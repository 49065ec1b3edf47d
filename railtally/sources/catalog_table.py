"""Parquet tables registered in the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import storage

# Set as a table option so that it applies to every write, regardless of the session's overwrite mode.
_DYNAMIC_PARTITION_OVERWRITE = "'partitionOverwriteMode' = 'dynamic'"


@dataclass(frozen=True)
class CatalogTable:
    """An external table named `database.table`, written with dynamic partition overwrite."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def create_if_absent(self) -> CatalogTable:
        """Register the table if it doesn't exist, picking up any data already at its location."""
        if self.spark.catalog.tableExists(self.name):
            return self
        location_exists = bool(storage.glob(self.spark, self.location))
        if not location_exists:
            storage.make_dirs(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS ({_DYNAMIC_PARTITION_OVERWRITE}) {partition_clause} LOCATION {{location}}",
            location=storage.qualify_path(self.spark, self.location),
        )
        if location_exists and self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition columns enable partition pruning."""
        return self.spark.table(self.name)

    def partitions(self) -> list[dict[str, str]]:
        """Return the partition values from the catalog without reading any data."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            dict(part.split("=") for part in row.partition.split("/"))
            for row in partition_rows
        ]

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Rebalancing writes a small partition as one file and splits a large one across tasks. If the
        input files already have that layout, pass `rebalance=False` to skip the shuffle.
        """
        df = df.select(self.schema.names)
        if self.partition_by:
            # A table that was registered without this option would lose all its other partitions.
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({_DYNAMIC_PARTITION_OVERWRITE})"
            )
            df.sparkSession.catalog.refreshTable(self.name)
            if rebalance:
                df = df.hint("rebalance", *self.partition_by)
        df.write.insertInto(self.name, overwrite=True)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{location}}",
        location=storage.qualify_path(spark, location),
    )
