"""Data lake layout for one deployment: zones, tables and checkpoints under a common root."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import schemas, storage
from railtally.scratch import create_scratch_dir
from railtally.session import configure
from railtally.sources.catalog_table import CatalogTable, create_database
from railtally.sources.hours import HourPartition
from railtally.sources.processed_zone import ProcessedZone
from railtally.sources.raw_zone import RawZone
from railtally.sources.refiled_lines import LineRelocationLog
from railtally.sources.run_log import RunLog


class Lake:
    """Entry point to all data stored by the jobs. Tables are created on first access."""

    def __init__(self, spark: SparkSession, root: str, database: str = "rail") -> None:
        self.spark = configure(spark)
        self.root = storage.qualify_path(spark, root)
        self.database = database
        self.raw = RawZone(spark, self.path("raw"), self.path("compacted"))
        self.refiled = LineRelocationLog(spark, self.path("refiled"))
        self.processed = ProcessedZone(spark, self.path("processed"))
        self.run_log = RunLog(spark, self.path("refresh_runs"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared scratch storage. It is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid4().hex}")

    @property
    def movements(self) -> CatalogTable:
        """The movements table, partitioned by UTC hour."""
        return self.table(
            "movements", schemas.HOURLY_MOVEMENT_SCHEMA, *schemas.HOUR_COLUMNS
        )

    @property
    def companies(self) -> CatalogTable:
        """The operating companies table."""
        return self.table("operating_companies", schemas.COMPANY_SCHEMA)

    def filed_lines(self, hours: Sequence[HourPartition] | None = None) -> DataFrame:
        """Read `line_text`, `dt` and `hour` from the raw zone, with backfill relocations applied."""
        return self.refiled.apply(self.raw.lines(hours), hours)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path("checkpoints", job_name)

    def table(self, name: str, schema: StructType, *partition_by: str) -> CatalogTable:
        """Get or create the named table in the lake."""
        return self.attach(name, self.path("tables", name), schema, *partition_by)

    def attach(
        self, name: str, location: str, schema: StructType, *partition_by: str
    ) -> CatalogTable:
        """Get or create an external table in the lake's database over the Parquet data at `location`."""
        create_database(self.spark, self.database, self.path("tables"))
        table = CatalogTable(
            self.spark, f"{self.database}.{name}", location, schema, partition_by
        )
        return table.create_if_absent()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()
