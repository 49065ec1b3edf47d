"""Helpers for building small synthetic inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.sources.dataset import TABLE_SCHEMAS
from railtally.sources.lake import Lake


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 1 July 2025 if omitted."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-07-01 {text}"
    ).replace(tzinfo=timezone.utc)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows. Columns missing from a dict are null."""
    dicts = [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def movements(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.MOVEMENT_SCHEMA)


def add_parquet_file(directory: Path | str, table: pa.Table) -> None:
    """Atomically add a Parquet file to a directory."""
    directory = Path(directory)
    name = f"{uuid4().hex}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / f".{name}")
    (directory / f".{name}").rename(directory / name)


def land_file(lake: Lake, hour: str, *rows: dict, suffix: str = ".json") -> None:
    """Write an NDJSON file to an hourly raw-zone partition of 1 July 2025, simulating an external writer."""
    partition_dir = Path(
        lake.raw.root.removeprefix("file:"), "dt=2025-07-01", f"hour={hour}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(f"{json.dumps(row)}\n" for row in rows)
    (partition_dir / f"batch-0-{uuid4().hex}{suffix}").write_text(
        text, encoding="utf-8"
    )


@contextmanager
def spoil_date(root: Path, date: str) -> Iterator[None]:
    """Temporarily corrupt one date partition of the keyed tables under `root` and assert it is not rewritten."""
    backups = {file: file.read_bytes() for file in root.rglob(f"date={date}/*.parquet")}
    assert backups
    for file in backups:
        file.write_bytes(b"corrupted on purpose")
    yield
    assert set(root.rglob(f"date={date}/*.parquet")) == set(backups)
    for file, contents in backups.items():
        file.write_bytes(contents)


def table_rows(data_dir: str, table: str, *columns: str) -> list[dict]:
    return pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns) or None
    ).to_pylist()


def to_epoch_seconds(timestamp: datetime) -> int:
    return math.floor(timestamp.timestamp())


def evaluate_column_function(
    spark: SparkSession,
    values: Iterable,
    function: Callable[[Column], Column],
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    results = records(df.select("place", function(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def payload(**fields: object) -> bytes:
    return json.dumps(fields).encode()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return Counter(tuple(_to_hashable(value) for value in row.values()) for row in rows)


def physical_plan(df: DataFrame) -> str:
    """Return the plan that `explain("formatted")` would print."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring order and float rounding errors."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    names = actual.column_names
    expected = expected.select(names).cast(
        pa.schema((f.name, f.type) for f in actual.schema)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{names}: {actual_row} != {expected_row}"


def _to_hashable(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def _column_types(table: pa.Table) -> dict[str, int]:
    return {field.name: field.type.id for field in table.schema}


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors can't change the order."""
    float_indices = [
        i for i, field in enumerate(table.schema) if pa.types.is_floating(field.type)
    ]
    sort_indices = [
        i for i in range(table.num_columns) if i not in float_indices
    ] + float_indices
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_indices])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
