"""Readers for the operating company CSV, which has a header and string columns `toc_id` and `company_name`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.json_text import is_blank
from railtally.schemas import COMPANY_SCHEMA

# Quotes are escaped by doubling them; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}


def read_company_file(spark: SparkSession, path: str) -> DataFrame:
    """Read operating companies from a CSV file."""
    return _empty_as_null(
        spark.read.csv(path, COMPANY_SCHEMA, header=True, **_CSV_OPTIONS)
    )


def parse_company_lines(lines_df: DataFrame) -> DataFrame:
    """Parse operating companies from CSV lines given as `line_no` and `line_text` rows."""
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    data_lines_df = lines_df.filter(
        (F.col("line_no") > header_line_no) & ~is_blank(F.col("line_text"))
    )
    parsed_df = data_lines_df.select(
        F.from_csv("line_text", COMPANY_SCHEMA.toDDL(), _CSV_OPTIONS).alias("company")
    )
    return _empty_as_null(parsed_df.select("company.*"))


def _empty_as_null(companies_df: DataFrame) -> DataFrame:
    return companies_df.select(
        [F.nullif(name, F.lit("")).alias(name) for name in COMPANY_SCHEMA.names]
    )
