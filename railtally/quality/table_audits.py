"""Audits of the movements table for issues that the declared data tests don't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.analytics.train_groups import assign_chain_ids
from railtally.functions.reports import (
    EARLY,
    EVENT_KEY,
    LATE,
    OFF_ROUTE,
    ON_TIME,
    delay_seconds,
    has_status,
    all_non_empty,
    is_flagged,
    is_valid_train_id,
    all_not_null,
    minutes_to_next_report,
    percent,
    report_rank,
)
from railtally.functions.times import hour_start
from railtally.schemas import TIMESTAMP, STRING
from railtally.scratch import materialize

ON_TIME_MARGIN_SECONDS = 60


def audit_company_join(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the fact join's input and output rows per `toc_id`, flagging null, unmatched and duplicate keys."""
    join_keys = movements.select("toc_id", F.lit(False).alias("listed")).unionByName(
        companies.select("toc_id", F.lit(True).alias("listed"))
    )
    is_null = F.col("toc_id").isNull()
    movement_rows = F.col("movement_rows")
    company_rows = F.col("company_rows")
    fan_out = F.when(is_null | (company_rows == 0), 1).otherwise(company_rows)
    finding = (
        F.when(is_null, "null_id")
        .when(company_rows == 0, "unlisted")
        .when(company_rows > 1, "repeated")
        .when(movement_rows == 0, "unused")
        .otherwise("ok")
    )
    return (
        join_keys.groupBy("toc_id")
        .agg(
            F.count_if(~F.col("listed")).alias("movement_rows"),
            F.count_if("listed").alias("company_rows"),
        )
        .withColumns({"fact_rows": movement_rows * fan_out, "finding": finding})
    )


def audit_status_consistency(movements: DataFrame) -> DataFrame:
    """Count records by event source, reported status and the status implied by delay and off-route flag."""
    delay = delay_seconds()
    implied_status = (
        F.when(is_flagged("offroute_ind"), OFF_ROUTE)
        .when(delay >= ON_TIME_MARGIN_SECONDS, LATE)
        .when(delay <= -ON_TIME_MARGIN_SECONDS, EARLY)
        .when(delay.isNotNull(), ON_TIME)
    )
    return (
        movements.groupBy(
            "event_source", "variation_status", implied_status.alias("implied_status")
        )
        .agg(F.count("*").alias("record_count"))
        .withColumn("agrees", F.col("variation_status") == F.col("implied_status"))
    )


def correction_impact(movements: DataFrame) -> DataFrame:
    """Compare the on-time percentage per planned date before and after deduplicating reports by event."""
    is_on_time = has_status(ON_TIME)
    return (
        movements.filter(all_not_null(*EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_on_time).alias("on_time_reports"),
            F.min_by(is_on_time, report_rank()).alias("is_on_time"),
        )
        .groupBy(F.to_date("planned_timestamp").alias("planned_date"))
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("*").alias("event_count"),
            percent(F.sum("on_time_reports"), F.sum("reports")).alias(
                "pct_reports_on_time"
            ),
            percent(F.count_if("is_on_time"), F.count("*")).alias("pct_events_on_time"),
        )
    )


def missed_reporting_points(movements: DataFrame) -> DataFrame:
    """Count, per location, the trains that were expected to report there but never did.

    A high miss rate suggests a faulty reporting point, whose delays are absent from all metrics. A
    train whose id changed counts as one train. Two kinds of missing report are not attributable to
    the location, so they are counted separately and excluded from the rate: those due after the
    table's latest event, and those due in an hour with no loaded data.
    """
    run_time = F.make_dt_interval(mins=F.coalesce(minutes_to_next_report(), F.lit(0)))
    locations = F.posexplode(F.array("loc_stanox", "next_report_stanox")).alias(
        "ahead", "stanox"
    )
    is_next_location = F.col("ahead") == 1
    expected_reports = (
        movements.filter(is_valid_train_id())
        .join(materialize(assign_chain_ids(movements)), "train_id", "left")
        .withColumn("due_at", F.col("actual_timestamp") + run_time)
        .select(F.coalesce("chain_id", "train_id").alias("train"), "due_at", locations)
        .filter(all_non_empty("stanox"))
        .groupBy("stanox", "train")
        .agg(
            F.bool_or(is_next_location).alias("announced"),
            F.bool_and(is_next_location).alias("silent"),
            F.max(F.when(is_next_location, F.col("due_at"))).alias("due_at"),
        )
        .filter("announced")
        .withColumn("hour", hour_start("due_at"))
    )
    by_hour = movements.groupBy(hour_start("actual_timestamp").alias("hour"))
    loaded_hours = materialize(by_hour.agg(F.max("actual_timestamp").alias("newest")))
    outcome = (
        F.when(~F.col("silent"), "reported")
        .when(F.col("due_at") > loaded_hours.agg(F.max("newest")).scalar(), "not_due")
        .when(all_not_null("due_at") & ~all_not_null("newest"), "unloaded")
        .otherwise("missed")
    )
    unreported_counts = [
        F.count_if(F.col("fate") == n).alias(f"{n}_trains")
        for n in ("missed", "unloaded", "not_due")
    ]
    eligible_count = (
        F.col("announced_trains") - F.col("unloaded_trains") - F.col("not_due_trains")
    )
    return (
        expected_reports.join(loaded_hours, "hour", "left")
        .withColumn("fate", outcome)
        .groupBy("stanox")
        .agg(F.count("*").alias("announced_trains"), *unreported_counts)
        .withColumn("pct_missed", percent("missed_trains", eligible_count))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus empty count and max length for strings.

    All statistics are derived from (column, value) counts, so the input is scanned only once.
    """
    string_columns = [
        (
            F.unix_micros(field.name)
            if field.dataType == TIMESTAMP
            else F.col(field.name)
        ).cast(STRING)
        for field in df.schema
    ]
    column_index = F.col("pos")
    value = F.col("col")
    frequency = F.col("count")
    value_counts = (
        df.select(F.posexplode(F.array(*string_columns)))
        .groupBy(column_index, value)
        .count()
    )
    is_string = F.lit([field.dataType == STRING for field in df.schema])[column_index]
    column_stats = value_counts.groupBy(column_index).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.when(value == "", frequency)).alias("empty_count"),
        F.max(F.when(is_string, F.length(value))).alias("max_length"),
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "pos", "column_name"
    )
    profile = column_names.join(column_stats, "pos", "left").drop("pos")
    return profile.fillna(
        0, ["row_count", "null_count", "distinct_count", "empty_count"]
    )
