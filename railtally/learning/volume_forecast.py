"""Forecast hourly record counts per company with a multiplicative seasonal model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import all_not_null
from railtally.functions.times import HOUR, hour_start, to_local_timestamp
from railtally.scratch import materialize


def compute_hourly_counts(movements: DataFrame) -> DataFrame:
    """Compute `record_count` per company id and UTC hour."""
    return (
        movements.filter(all_not_null("toc_id", "actual_timestamp"))
        .groupBy("toc_id", hour_start("actual_timestamp").alias("hour_start"))
        .agg(F.count("*").alias("record_count"))
    )


def forecast(history: DataFrame, start: datetime, hours: int = 48) -> DataFrame:
    """Predict an hourly `forecast_count` for each company in `history`, for `hours` hours from `start`.

    The forecast is the company's share of all records, times the network's median count for that
    hour of day, times a weekday factor. Seasonality uses London local time because timetables do.
    Hours that were never loaded are excluded rather than treated as zero, and the median keeps past
    outages from biasing the forecast.
    """
    total_records = F.sum("record_count")
    hourly_totals = (
        history.groupBy("hour_start")
        .agg(total_records.alias("total"))
        .withColumns(_seasonal_features())
    )
    hourly_medians = hourly_totals.groupBy("local_hour").agg(
        F.median("total").alias("typical")
    )
    weekday_factors = (
        hourly_totals.join(hourly_medians, "local_hour")
        .groupBy("weekday")
        .agg((F.sum("total") / F.sum("typical")).alias("factor"))
    )
    shares = history.groupBy("toc_id").agg(
        (total_records / history.agg(total_records).scalar()).alias("share")
    )
    horizon = F.sequence(F.lit(start), F.lit(start + (hours - 1) * HOUR), F.lit(HOUR))
    forecast_count = F.col("share") * F.col("typical") * F.col("factor")
    return (
        shares.withColumn("hour_start", F.explode(horizon))
        .withColumns(_seasonal_features())
        .join(hourly_medians, "local_hour", "left")
        .join(weekday_factors, "weekday", "left")
        .fillna({"typical": 0.0, "factor": 1.0})
        .select("toc_id", "hour_start", forecast_count.alias("forecast_count"))
    )


def backtest(movements: DataFrame, cutoff: datetime, hours: int = 48) -> DataFrame:
    """Fit on data before `cutoff`, which must be hour-aligned, and return actual and forecast counts."""
    counts = materialize(compute_hourly_counts(movements))
    return (
        forecast(counts.filter(F.col("hour_start") < cutoff), cutoff, hours)
        .join(counts, ["toc_id", "hour_start"], "left")
        .fillna({"record_count": 0})
        .select("toc_id", "hour_start", "record_count", "forecast_count")
    )


def _seasonal_features() -> dict[str, Column]:
    local_time = to_local_timestamp("hour_start")
    return {"local_hour": F.hour(local_time), "weekday": F.weekday(local_time)}
