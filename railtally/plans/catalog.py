"""Discovery of the predefined queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from railtally.schemas import MOVEMENT_FIELDS

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingestion",
    "warehouse",
    "reporting",
    "quality",
    "analytics",
    "learning",
    "live",
)

_SQL_CONSTANTS = {
    "movement_fields": json.dumps(dict.fromkeys(MOVEMENT_FIELDS, "VARCHAR")),
    "iso_time": r"^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?$",
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or None if it has no SQL file."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = Template(
        resources.files(__package__).joinpath("shared.sql").read_text("utf-8")
    )
    return f"{shared_sql.safe_substitute(_SQL_CONSTANTS)}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
