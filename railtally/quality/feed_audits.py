"""Data quality audits of the raw feed and topic messages, before ingestion normalizes them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from railtally.functions.reports import all_not_null
from railtally.functions.times import (
    HOUR,
    from_iso_text,
    has_offset,
    hour_start,
    matches_timezone,
    seconds_between,
    time_bucket_start,
)
from railtally.ingest.feed import MISSING_TIME_TEXT, extract_movement_bodies
from railtally.ingest.messages import decode_messages, decode_movements
from railtally.operators import percentiles
from railtally.schemas import MOVEMENT_FIELDS, STRING, TIME_FIELDS
from railtally.scratch import materialize


def audit_timestamp_formats(messages: DataFrame) -> DataFrame:
    """Count values per timestamp field and format: missing, invalid, no offset, London or other offset."""
    raw_value = F.col("text")
    parsed_timestamp = F.col("instant")
    format_category = (
        F.when(raw_value.isNull() | raw_value.isin("", MISSING_TIME_TEXT), "missing")
        .when(parsed_timestamp.isNull(), "invalid")
        .when(~has_offset(raw_value), "no_offset")
        .when(matches_timezone(raw_value, parsed_timestamp), "london")
        .otherwise("other_offset")
    )
    return (
        decode_messages(messages, TIME_FIELDS)
        .unpivot([], list(TIME_FIELDS), "field_name", "text")
        .withColumn("instant", from_iso_text(raw_value))
        .groupBy("field_name", format_category.alias("form"))
        .agg(
            F.count("*").alias("value_count"),
            F.min(parsed_timestamp).alias("earliest"),
            F.max(parsed_timestamp).alias("latest"),
        )
    )


def audit_schema_drift(frames: DataFrame) -> DataFrame:
    """Count present, absent, empty and non-string values per observed or expected movement body key."""
    entries = frames.sparkSession.tvf.variant_explode_outer(F.col("body").outer())
    is_object_body = all_not_null("key") | F.schema_of_variant("body").startswith(
        "OBJECT"
    )
    is_null = F.is_variant_null("value")
    is_string = F.schema_of_variant("value") == "STRING"
    # Each body has exactly one first entry (null for an empty body), so counting those gives the body count.
    key_stats = materialize(
        extract_movement_bodies(frames, VariantType())
        .lateralJoin(entries)
        .filter(is_object_body)
        .groupBy(F.col("key").alias("key_name"))
        .agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first_entries"),
            F.count("*").alias("present_count"),
            F.count_if(
                is_null | (is_string & (F.col("value").cast(STRING) == ""))
            ).alias("empty_count"),
            F.count_if(~is_null & ~is_string).alias("non_text_count"),
            F.min("received_at").alias("first_seen"),
        )
    )
    body_count = F.coalesce(key_stats.agg(F.sum("first_entries")).scalar(), F.lit(0))
    expected_keys = frames.sparkSession.tvf.explode(F.lit(list(MOVEMENT_FIELDS))).toDF(
        "key_name"
    )
    return (
        key_stats.filter(all_not_null("key_name"))
        .join(expected_keys, "key_name", "full")
        .fillna(0)
        .select(
            "key_name",
            F.col("key_name").isin(*MOVEMENT_FIELDS).alias("known"),
            "present_count",
            (body_count - F.col("present_count")).alias("absent_count"),
            "empty_count",
            "non_text_count",
            "first_seen",
        )
    )


def audit_ingest_lag(messages: DataFrame) -> DataFrame:
    """Summarize event-to-broker lag per event hour and count messages that arrived after the hour ended."""
    timestamped_movements = (
        decode_movements(messages, ["actual_timestamp"])
        .filter(all_not_null("actual_timestamp"))
        .withColumn("hour_start", hour_start("actual_timestamp"))
    )
    lag = seconds_between("actual_timestamp", "broker_time")
    after_hour_count = F.count_if(
        F.col("broker_time") >= F.col("hour_start") + F.lit(HOUR)
    ).alias("missed")
    return (
        percentiles.build_histogram(
            timestamped_movements, "hour_start", lag, after_hour_count
        )
        .groupBy("hour_start")
        .agg(
            percentiles.row_count().alias("message_count"),
            F.sum("missed").alias("after_hour_count"),
            *(percentiles.percentile(p).alias(f"p{p}_lag_seconds") for p in (50, 99)),
            percentiles.histogram_max().alias("max_lag_seconds"),
        )
    )


def feed_outages(
    frames: DataFrame, gap_threshold: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find gaps between consecutive frames that exceed `gap_threshold` and may indicate lost reports.

    Such a gap cannot fit inside a time bucket of width `gap_threshold`, so only the first and last
    frame of each bucket are compared. The window is unpartitioned, but processes only one row per
    bucket: 96 rows per day by default.
    """
    return (
        frames.groupBy(time_bucket_start("received_at", gap_threshold))
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("silent_from"),
        )
        .select(
            "silent_from",
            F.lead("first").over(Window.orderBy("first")).alias("silent_until"),
        )
        .filter(F.col("silent_until") > F.col("silent_from") + F.lit(gap_threshold))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )
