"""Replace the operating company list, and preview the impact of a replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import all_not_null
from railtally.schemas import COMPANY_SCHEMA
from railtally.sources.lake import Lake


def load_companies(lake: Lake, companies: DataFrame) -> DataFrame:
    """Overwrite the lake's companies table and return its new contents."""
    lake.companies.replace(companies)
    return lake.companies.read()


def diff_company_lists(
    old_companies: DataFrame, new_companies: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the company IDs whose names differ between two lists, with the affected movement counts."""
    company_name = F.col("company_name")
    is_new = F.col("is_new")
    all_companies = old_companies.select(
        *COMPANY_SCHEMA.names, F.lit(False).alias("is_new")
    ).unionByName(
        new_companies.select(*COMPANY_SCHEMA.names, F.lit(True).alias("is_new"))
    )
    change_kind = (
        F.when(F.size("old_names") == 0, "added")
        .when(F.size("new_names") == 0, "removed")
        .otherwise("changed")
    )
    return (
        all_companies.filter(all_not_null(*COMPANY_SCHEMA.names))
        .groupBy("toc_id")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_new, company_name))).alias(
                "old_names"
            ),
            F.sort_array(F.collect_set(F.when(is_new, company_name))).alias(
                "new_names"
            ),
        )
        .filter(F.col("old_names") != F.col("new_names"))
        .withColumn("change_kind", change_kind)
        .join(
            movements.groupBy("toc_id").agg(F.count("*").alias("movement_rows")),
            "toc_id",
            "left",
        )
        .fillna({"movement_rows": 0})
    )
