"""Company punctuality comparisons and trends over time.

Records are pre-aggregated, so window functions process one row per company and day or hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.ordering import timestamp_desc_key, asc_nulls_last_key
from railtally.functions.reports import (
    LATE,
    ON_TIME,
    delay_seconds,
    is_delayed_by,
    is_flagged,
    all_not_null,
    percent,
)
from railtally.functions.times import LONDON, hour_start, to_local_timestamp
from railtally.operators import percentiles
from railtally.reporting.dashboard import status_counts, with_pct_on_time
from railtally.reporting.fact import Fact
from railtally.reporting.models import RECENT_DAYS

# One-tailed critical value of the standard normal distribution at p = 0.001.
ANOMALY_Z_SCORE = 3.09


def daily_top_companies(fact: Fact, days: int = RECENT_DAYS) -> DataFrame:
    """Return the companies with the most late and most on-time records over each date and the `days` before it."""
    rolling_counts = (
        _daily_counts(fact)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.date_add("actual_date", "age").alias("as_of_date"), "company_name")
        .agg(
            F.min("age").alias("age"),
            F.sum("late_count").alias(LATE),
            F.sum("on_time_count").alias(ON_TIME),
        )
        .unpivot(
            ["as_of_date", "company_name", "age"], None, "variation_status", "records"
        )
    )
    count_desc_key = F.struct(-F.col("records"), asc_nulls_last_key("company_name"))
    return (
        rolling_counts.groupBy("as_of_date", "variation_status")
        .agg(
            F.min_by("company_name", count_desc_key).alias("company_name"),
            F.max("records").alias("record_count"),
            F.sum("records").alias("status_total"),
            (F.min("age") == 0).alias("date_has_records"),
        )
        .filter(F.col("date_has_records") & (F.col("status_total") > 0))
        .drop("date_has_records")
    )


def daily_league(fact: Fact) -> DataFrame:
    """Rank companies with a non-null name by daily on-time percentage, and add the previous day's rank."""
    rank_window = Window.partitionBy("actual_date").orderBy(F.desc("pct_on_time"))
    company_window = Window.partitionBy("company_name").orderBy("actual_date")
    has_previous_day = F.lag("actual_date").over(company_window) == F.date_sub(
        "actual_date", 1
    )
    return (
        with_pct_on_time(_daily_counts(fact).filter(all_not_null("company_name")))
        .select("actual_date", "company_name", "record_count", "pct_on_time")
        .withColumn("day_rank", F.rank().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(has_previous_day, F.lag("day_rank").over(company_window)),
        )
    )


def local_hour_punctuality(fact: Fact, timezone: str = LONDON) -> DataFrame:
    """Compute the percentage of late records by local weekday (1 is Monday) and hour."""
    return (
        fact.filter(all_not_null("actual_timestamp"))
        .with_columns(
            clock=hour_start(to_local_timestamp("actual_timestamp", timezone))
        )
        .aggregate(["clock"], status_counts(LATE))
        .withColumns(
            {"local_weekday": F.weekday("clock") + 1, "local_hour": F.hour("clock")}
        )
        .groupBy("local_weekday", "local_hour")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("record_count").alias("record_count"),
            F.sum("late_count").alias("late_count"),
        )
        .withColumn("pct_late", percent("late_count", "record_count"))
    )


def delay_percentiles(fact: Fact) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of each company's delay against the timetable."""
    delay_counts = (
        fact.filter(all_not_null("actual_timestamp", "planned_timestamp"))
        .with_columns(value=delay_seconds())
        .aggregate(["company_name", "value"], [F.count("*").alias("rows")])
    )
    return (
        percentiles.build_histogram_from_counts(delay_counts, "company_name")
        .groupBy("company_name")
        .agg(
            percentiles.row_count().alias("record_count"),
            percentiles.mean().alias("mean_delay_seconds"),
            *(
                percentiles.percentile(p).alias(f"p{p}_delay_seconds")
                for p in (50, 90, 99)
            ),
            percentiles.histogram_max().alias("max_delay_seconds"),
        )
    )


def terminus_punctuality(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Count trains that reached their terminus less than 1, 5 and 10 minutes late, per date and company."""
    latest_first_key = F.struct(
        timestamp_desc_key("actual_timestamp"),
        timestamp_desc_key("planned_timestamp"),
        asc_nulls_last_key("toc_id"),
    )
    arrival = F.struct(
        F.to_date("actual_timestamp").alias("actual_date"),
        "toc_id",
        delay_seconds().alias("delay"),
    )
    arrivals = (
        movements.filter(
            all_not_null("train_id", "actual_timestamp", "planned_timestamp")
        )
        .filter(is_flagged("train_terminated"))
        .groupBy("train_id")
        .agg(F.min_by(arrival, latest_first_key).alias("arrival"))
        .select("arrival.*")
    )
    threshold_counts = [
        F.count_if(F.col("delay") < 60 * m).alias(f"within_{m}") for m in (1, 5, 10)
    ]
    return (
        Fact(arrivals, companies.select("toc_id", "company_name").distinct())
        .aggregate(
            ["actual_date", "company_name"],
            [F.count("*").alias("train_count"), *threshold_counts],
        )
        .withColumn("pct_within_5", percent("within_5", "train_count"))
    )


def late_rate_anomalies(
    movements: DataFrame,
    late_after: timedelta = timedelta(minutes=10),
    z_threshold: float = ANOMALY_Z_SCORE,
) -> DataFrame:
    """Flag unusually high hourly late-train rates with a z-test against the company's rate on all other dates."""
    hourly_counts = (
        movements.filter(all_not_null("toc_id", "train_id", "actual_timestamp"))
        .groupBy(
            "toc_id", hour_start("actual_timestamp").alias("hour_start"), "train_id"
        )
        .agg(F.bool_or(is_delayed_by(late_after)).alias("late"))
        .groupBy("toc_id", "hour_start")
        .agg(F.count("*").alias("train_count"), F.count_if("late").alias("late_trains"))
    )
    company_window = Window.partitionBy("toc_id")
    company_date_window = Window.partitionBy("toc_id", F.to_date("hour_start"))
    baseline_late_trains, baseline_train_count = (
        F.sum(name).over(company_window) - F.sum(name).over(company_date_window)
        for name in ("late_trains", "train_count")
    )
    train_count = F.col("train_count")
    baseline = F.col("usual_share")
    z_score = F.try_divide(
        F.col("late_trains") / train_count - baseline,
        F.sqrt(baseline * (1 - baseline) / train_count),
    )
    return (
        hourly_counts.withColumn(
            "usual_share", F.try_divide(baseline_late_trains, baseline_train_count)
        )
        .withColumn("z_score", z_score)
        .withColumn(
            "is_anomaly", F.coalesce(F.col("z_score") > z_threshold, F.lit(False))
        )
    )


def _daily_counts(fact: Fact) -> DataFrame:
    fact_with_date = fact.filter(all_not_null("actual_timestamp")).dated()
    return fact_with_date.aggregate(
        ["actual_date", "company_name"], status_counts(LATE, ON_TIME)
    )
