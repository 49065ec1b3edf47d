"""Publish the models as catalog views for SQL users and dashboards."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.reporting.descriptions import (
    COLUMN_DESCRIPTIONS,
    DASHBOARDS,
    MODEL_DESCRIPTIONS,
)
from railtally.reporting.models import (
    FCT_MOVEMENTS,
    MODELS,
    STG_MOVEMENTS,
    Model,
    recent_start,
)
from railtally.sources.catalog_table import create_database
from railtally.sources.lake import Lake

_DICTIONARY_COLUMNS = (
    "layer",
    "model",
    "column_name",
    "column_no",
    "data_type",
    "depends_on",
    "dashboard",
    "null_count",
    "model_description",
    "column_description",
)

# Matches a string literal (which must not be rewritten) or a view name in `staging` or `reporting`.
_LITERAL_OR_VIEW_PATTERN = re.compile(
    r"""(['"])(?:\\.|(?!\1).)*\1|`?\b(?:staging|reporting)`?\.`?(\w+)`?""", re.I | re.S
)


def publish_views(lake: Lake, today: date | None = None) -> None:
    """Create or replace each model's view in the `staging` or `reporting` schema, with view and column comments.

    The views reference the lake's tables by name, so later loads are visible immediately. Unless
    `today` is given, the lookback window is relative to the current date at query time.
    """
    for layer in {model.layer for model in MODELS}:
        create_database(lake.spark, layer, lake.path("views", layer))
    for model, query in _render_models(
        lake, today, {model.name: model.view for model in MODELS}
    ):
        columns = (
            f"{name} COMMENT {_quote_literal(COLUMN_DESCRIPTIONS[name])}"
            for name in lake.spark.sql(query).columns
        )
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {model.view} ({', '.join(columns)}) "
            f"COMMENT {_quote_literal(MODEL_DESCRIPTIONS[model.name])} AS {query}"
        )


def publish_if_absent(lake: Lake) -> None:
    """Publish all views if any is missing from the catalog; otherwise do nothing."""
    if not all(lake.spark.catalog.tableExists(model.view) for model in MODELS):
        publish_views(lake)


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row per column of each published view, with its catalog metadata and `null_count`."""

    def describe_model(model: Model) -> DataFrame:
        column_structs = (
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(column.dataType).alias("data_type"),
                F.count_if(F.isnull(column.name)).alias("null_count"),
                F.lit(column.description).alias("column_description"),
            )
            for position, column in enumerate(spark.catalog.listColumns(model.view), 1)
        )
        return (
            spark.table(model.view)
            .agg(F.array(*column_structs).alias("columns"))
            .select(
                F.lit(model.layer).alias("layer"),
                F.lit(model.name).alias("model"),
                F.inline("columns"),
                F.lit(model.inputs).alias("depends_on"),
                F.lit(DASHBOARDS.get(model.name)).cast("string").alias("dashboard"),
                F.lit(spark.catalog.getTable(model.view).description).alias(
                    "model_description"
                ),
            )
        )

    return reduce(DataFrame.unionByName, map(describe_model, MODELS)).select(
        *_DICTIONARY_COLUMNS
    )


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Query each published view and return its `layer`, `model` and `row_count`."""
    counts = (
        spark.table(model.view).select(
            F.lit(model.layer).alias("layer"),
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
        )
        for model in MODELS
    )
    return reduce(DataFrame.unionByName, counts)


def run_query(spark: SparkSession, sql: str, **parameters: object) -> DataFrame:
    """Run an ad hoc query, with `:name` markers bound to `parameters`.

    The SQL is wrapped in parentheses, where only queries are valid, so an accidental DROP or INSERT
    fails to parse. This safeguard is not a substitute for the catalog's access control.
    """
    return spark.sql(_parenthesize(sql), args=parameters or None)


def run_query_with_model_ctes(
    lake: Lake, sql: str, today: date | None = None
) -> DataFrame:
    """Run an ad hoc query against the models for the given lake and date, without modifying the catalog.

    The models are prepended as common table expressions (CTEs), and view references are rewritten to use them.
    """
    cte_names = {model.name: f"private_{model.name}" for model in MODELS}
    ctes = ", ".join(
        f"{cte_names[model.name]} AS ({query})"
        for model, query in _render_models(lake, today, cte_names)
    )
    rewritten_sql = _LITERAL_OR_VIEW_PATTERN.sub(
        lambda match: cte_names.get((match[2] or "").lower(), match[0]), sql
    )
    return lake.spark.sql(f"WITH {ctes} {_parenthesize(rewritten_sql)}")


def _parenthesize(sql: str) -> str:
    return f"(\n{sql.strip().rstrip(';')}\n)"


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _render_models(
    lake: Lake, today: date | None, model_relations: dict[str, str]
) -> Iterator[tuple[Model, str]]:
    """Yield each model with its SQL over the lake's tables, resolving upstream models via `model_relations`."""
    relations = {
        "movements": lake.movements.name,
        "operating_companies": lake.companies.name,
        **model_relations,
    }
    is_date_partitioned = "dt" in lake.movements.read().columns
    for model in MODELS:
        input_relations = relations
        if model.is_recent and is_date_partitioned:
            input_relations = relations | {
                FCT_MOVEMENTS.name: _recent_fact_subquery(relations, today)
            }
        yield model, model.sql(today).format(**input_relations)


def _recent_fact_subquery(relations: dict[str, str], today: date | None) -> str:
    """Build a fact subquery over recent partitions, pruning on `dt` before staging drops that column."""
    recent_movements_sql = f"(SELECT * FROM {relations['movements']} WHERE dt >= string({recent_start(today)}))"
    staging_override = {
        STG_MOVEMENTS.name: f"({STG_MOVEMENTS.sql().format(movements=recent_movements_sql)})"
    }
    return f"({FCT_MOVEMENTS.sql().format(**relations | staging_override)})"
