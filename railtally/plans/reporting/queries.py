"""Queries over the dataset's movements and companies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.times import hour_partition_columns
from railtally.reporting import dashboard, models, trends, views
from railtally.sources.dataset import Dataset
from railtally.sources.lake import Lake

# The recorded dataset is static, so the three-day lookback is relative to a fixed date.
REPORT_DATE = date(2025, 10, 25)

# Count manual reports per company and compare the late rates of manual and automatic reports.
MANUAL_REPORTING_SQL = """
    SELECT company_name,
           count(*) AS record_count,
           count_if(event_source = 'MANUAL') AS manual_count,
           100 * avg(int(variation_status <=> 'LATE'))
               FILTER (WHERE event_source = 'MANUAL') AS pct_late_manual,
           100 * avg(int(variation_status <=> 'LATE'))
               FILTER (WHERE event_source = 'AUTOMATIC') AS pct_late_automatic
    FROM reporting.fct_movements
    WHERE toc_id IN (SELECT toc_id FROM staging.stg_operating_companies)
    GROUP BY company_name
"""


def stg_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six movement columns used for reporting."""
    return models.stage_movements(_read_movements(spark, data_dir))


def fct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by enriching staged movements with operating company names."""
    return models.build_fact(
        _read_movements(spark, data_dir), _read_companies(spark, data_dir)
    )


def top_off_route_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train with the most off-route records."""
    return models.top_off_route_train(fct_movements(spark, data_dir))


def top_late_company(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the company with the most late records in the last three days."""
    return models.top_late_company(fct_movements(spark, data_dir), today)


def top_on_time_company(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the company with the most on-time records in the last three days."""
    return models.top_on_time_company(fct_movements(spark, data_dir), today)


def never_late_or_off_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trains that have never been late or off route, with their companies."""
    return models.never_late_or_off_route(fct_movements(spark, data_dir))


def peak_late_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the most late records for each day."""
    return models.peak_late_hour_per_day(fct_movements(spark, data_dir))


def recent_late_movements(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Read the last three days of late records from a stored table using partition pruning."""
    dated_df = _read_movements(spark, data_dir).select(
        *models.REPORTED_FIELDS,
        hour_partition_columns("actual_timestamp")["dt"].alias("dt"),
    )
    table = Lake.temporary(spark).table("movements", dated_df.schema, "dt")
    table.replace(dated_df)
    return models.get_recent_records(
        table.read(), _read_companies(spark, data_dir), today=today
    )


def build_reporting_models(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Publish the staging and reporting views over the dataset, and return their row counts."""
    views.publish_views(_attached_lake(spark, data_dir), today)
    return views.view_row_counts(spark)


def model_catalog(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Publish the views over the dataset, and build their data dictionary from the catalog."""
    views.publish_views(_attached_lake(spark, data_dir), today)
    return views.build_data_dictionary(spark)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = MANUAL_REPORTING_SQL,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Run SQL (the manual reporting query by default) on the models without changing published views."""
    return views.run_query_with_model_ctes(_attached_lake(spark, data_dir), sql, today)


def terminus_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trains per company reach their terminus within 1, 5 and 10 minutes of schedule."""
    return trends.terminus_punctuality(
        _read_movements(spark, data_dir), _read_companies(spark, data_dir)
    )


def late_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an unusually high share of a company's trains ran ten minutes late."""
    return trends.late_rate_anomalies(_read_movements(spark, data_dir))


def _read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("movements")


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("operating_companies")


def _attached_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    Dataset(spark, data_dir).attach_tables(lake, "movements", "operating_companies")
    return lake
