"""Declarative data quality checks for the staging models. All checks on a model share a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from railtally.functions.reports import EVENT_TYPES, STATUSES
from railtally.reporting.models import stage_companies, stage_movements
from railtally.schemas import TIMESTAMP, STRING
from railtally.sources.lake import Lake


@dataclass(frozen=True)
class Check:
    """Base class for single-column checks. A schema mismatch always counts as one failure."""

    column: str
    name: ClassVar[str]

    def suits(self, schema: StructType) -> bool:
        """Return whether the schema meets this check's requirements."""
        return self.column in schema.names


class ColumnExists(Check):
    """Checks that the column exists."""

    name = "column_exists"


@dataclass(frozen=True)
class ColumnType(Check):
    """Checks that the column has the expected data type."""

    kind: DataType
    name = "column_type"

    def suits(self, schema: StructType) -> bool:
        return super().suits(schema) and schema[self.column].dataType == self.kind


class ValueCheck(Check):
    """A check that derives failures from the row count of each candidate value."""

    def is_suspect(self) -> Column:
        """Return a predicate selecting the candidate rows to count."""
        raise NotImplementedError

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for a candidate value that occurs in `row_count` rows."""
        raise NotImplementedError


class RowCheck(ValueCheck):
    """A row-level check: every row matching `is_suspect` fails, independently of other rows."""


class NotNull(RowCheck):
    """Counts one failure per null row. Empty strings are not treated as null."""

    name = "not_null"

    def is_suspect(self) -> Column:
        return F.col(self.column).isNull()

    def failures(self, row_count: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Counts one failure per distinct value not in `values`. Nulls are ignored."""

    values: tuple[str, ...]
    name = "accepted_values"

    def is_suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


class Unique(ValueCheck):
    """Counts one failure per duplicated value. Nulls are ignored."""

    name = "unique"

    def is_suspect(self) -> Column:
        return F.col(self.column).isNotNull()

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("long")


# Checks for each staging model. Adding a check only requires an entry here.
STAGING_CHECKS: Mapping[str, Sequence[Check]] = {
    "stg_movements": (
        ColumnExists("event_type"),
        ColumnType("event_type", STRING),
        NotNull("event_type"),
        AcceptedValues("event_type", EVENT_TYPES),
        ColumnExists("actual_timestamp_utc"),
        ColumnType("actual_timestamp_utc", TIMESTAMP),
        NotNull("actual_timestamp_utc"),
        NotNull("variation_status"),
        AcceptedValues("variation_status", STATUSES),
        NotNull("train_id"),
        NotNull("toc_id"),
    ),
    "stg_operating_companies": (
        NotNull("toc_id"),
        Unique("toc_id"),
        NotNull("company_name"),
    ),
}


def check_staging(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Stage the two source tables and run all their declared checks."""
    staging_models = {
        "stg_movements": stage_movements(movements),
        "stg_operating_companies": stage_companies(companies),
    }
    return run_checks(staging_models, STAGING_CHECKS)


def quarantine_movements(lake: Lake, movements: DataFrame) -> DataFrame:
    """Write the `clean_movements` and `quarantined_movements` tables, and return the quarantined rows."""
    valid_df, invalid_df = split_by_checks(
        stage_movements(movements), STAGING_CHECKS["stg_movements"]
    )
    lake.save("clean_movements", valid_df)
    return lake.save("quarantined_movements", invalid_df)


def run_checks(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per model and check, with its `failures` count and a pass or fail `status`."""
    results = (
        _count_failures(df, checks[model]).select(F.lit(model).alias("model"), "*")
        for model, df in models.items()
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def split_by_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows using the row-level checks, adding `failed_checks` to invalid rows."""
    failure_conditions = {
        f"{c.name}:{c.column}": c.is_suspect()
        for c in checks
        if isinstance(c, RowCheck)
    }
    failure_labels = [
        F.when(failure_conditions[name], name) for name in sorted(failure_conditions)
    ]
    is_valid = F.coalesce(*failure_labels, F.lit(None)).isNull()
    failed_checks = F.array_compact(F.array(*failure_labels)).cast("array<string>")
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "failed_checks", failed_checks
    )


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    schema_matches = [check.suits(df.schema) for check in checks]
    failures_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit([int(not ok) for ok in schema_matches])).alias(
            "check", "failures"
        )
    )
    value_checks = {
        i: c
        for i, c in enumerate(checks)
        if schema_matches[i] and isinstance(c, ValueCheck)
    }
    if value_checks:
        failures_df = failures_df.unionByName(
            _count_failures_by_value(df, value_checks)
        )
    return failures_df.groupBy(
        F.lit([check.column for check in checks])[F.col("check")].alias("column_name"),
        F.lit([check.name for check in checks])[F.col("check")].alias("check_name"),
    ).agg(F.sum("failures").alias("failures"))


def _count_failures_by_value(
    df: DataFrame, checks: Mapping[int, ValueCheck]
) -> DataFrame:
    """Return `check` and `failures` per candidate value, first filtering out rows that no check flags."""
    candidates = [
        F.when(
            check.is_suspect(),
            F.struct(
                F.lit(i).alias("check"),
                F.col(check.column).cast("string").alias("value"),
            ),
        )
        for i, check in checks.items()
    ]
    failure_counts = (
        F.when(F.col("check") == i, c.failures(F.col("count")))
        for i, c in checks.items()
    )
    return (
        df.filter(F.coalesce(*candidates).isNotNull())
        .select(F.inline(F.array_compact(F.array(*candidates))))
        .groupBy("check", "value")
        .count()
        .select("check", F.coalesce(*failure_counts).alias("failures"))
    )
