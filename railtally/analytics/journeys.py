"""Journey analytics based on each train's sequence of movement reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.ordering import timestamp_desc_key, asc_nulls_last_key
from railtally.functions.reports import (
    ARRIVAL,
    DEPARTURE,
    LATE,
    OFF_ROUTE,
    STATUSES,
    delay_seconds,
    has_status,
    is_flagged,
    all_not_null,
)
from railtally.functions.times import seconds_between, time_bucket_start
from railtally.operators import percentiles
from railtally.operators.repeats import split_duplicate_candidates
from railtally.operators.sequences import runs, with_next_values
from railtally.schemas import MOVEMENT_FIELDS

REPORT_ORDER = ("actual_timestamp", "event_type", "loc_stanox", "planned_timestamp")
DWELL_OVERRUN_SECONDS = 60


def pair_consecutive_reports(movements: DataFrame) -> DataFrame:
    """Pair each distinct, complete report with the `next` report for the same train."""
    return with_next_values(
        movements.filter(all_not_null("train_id", *REPORT_ORDER)),
        "train_id",
        REPORT_ORDER,
    )


def summarize_journeys(movements: DataFrame) -> DataFrame:
    """Summarize each train's start and end times and locations, maximum delay and completion status."""
    earliest_key = F.struct("actual_timestamp", asc_nulls_last_key("loc_stanox"))
    latest_key = F.struct(
        timestamp_desc_key("actual_timestamp"), asc_nulls_last_key("loc_stanox")
    )
    reports = movements.filter(all_not_null("train_id", "actual_timestamp")).select(
        *MOVEMENT_FIELDS
    )
    unique_reports, duplicate_candidates = split_duplicate_candidates(
        reports, "train_id", *REPORT_ORDER
    )
    return (
        unique_reports.unionByName(duplicate_candidates.distinct())
        .withColumn("loc_stanox", F.nullif("loc_stanox", F.lit("")))
        .groupBy("train_id")
        .agg(
            F.min("actual_timestamp").alias("started_at"),
            F.max("actual_timestamp").alias("ended_at"),
            F.min_by("loc_stanox", earliest_key).alias("origin_stanox"),
            F.min_by("loc_stanox", latest_key).alias("final_stanox"),
            F.count("*").alias("report_count"),
            F.count_if(has_status(LATE)).alias("late_count"),
            F.count_if(has_status(OFF_ROUTE)).alias("off_route_count"),
            F.max(delay_seconds()).alias("max_delay_seconds"),
            F.bool_or(is_flagged("train_terminated")).alias("finished"),
        )
    )


def segment_delay_gain(movements: DataFrame) -> DataFrame:
    """Compute the delay that trains accumulate on each directed track segment."""
    return (
        _build_journey_segments(movements)
        .filter(F.col("loc_stanox") != F.col("next.loc_stanox"))
        .groupBy(
            F.col("loc_stanox").alias("from_stanox"),
            F.col("next.loc_stanox").alias("to_stanox"),
        )
        .agg(
            F.count("*").alias("run_count"),
            F.avg("taken").alias("mean_run_seconds"),
            F.avg("overrun").alias("mean_gain_seconds"),
            F.sum(F.greatest("overrun", F.lit(0))).alias("lost_seconds"),
        )
    )


def compute_dwell_times(movements: DataFrame) -> DataFrame:
    """Compute dwell time (arrival to departure) statistics per location."""
    stops = _build_journey_segments(movements).filter(
        (F.col("event_type") == ARRIVAL)
        & (F.col("next.event_type") == DEPARTURE)
        & (F.col("next.loc_stanox") == F.col("loc_stanox"))
    )
    overstay_count = F.count_if(F.col("overrun") >= DWELL_OVERRUN_SECONDS).alias(
        "overstays"
    )
    return (
        percentiles.build_histogram(stops, "loc_stanox", F.col("taken"), overstay_count)
        .groupBy("loc_stanox")
        .agg(
            percentiles.row_count().alias("stop_count"),
            percentiles.mean().alias("mean_dwell_seconds"),
            percentiles.percentile(50).alias("median_dwell_seconds"),
            percentiles.histogram_max().alias("max_dwell_seconds"),
            F.sum("overstays").alias("overstay_count"),
        )
    )


def disruption_spells(movements: DataFrame) -> DataFrame:
    """Return each train's runs of consecutive late or consecutive off-route reports, with the next status."""
    report_columns = ("train_id", "actual_timestamp", "variation_status")
    return (
        runs(
            movements.filter(all_not_null(*report_columns) & has_status(*STATUSES)),
            *report_columns,
        )
        .filter(has_status(LATE, OFF_ROUTE))
        .withColumnsRenamed({"row_count": "report_count", "next_value": "next_status"})
    )


def network_snapshots(
    movements: DataFrame,
    interval: timedelta = timedelta(minutes=15),
    ttl_snapshots: int = 2,
) -> DataFrame:
    """Count running, late and off-route trains at fixed intervals.

    A report is valid for the next `ttl_snapshots` snapshots unless a later report supersedes it.
    Exploding it to only those snapshots turns the as-of join into a plain aggregation: a train
    is late in a snapshot if its latest late report is also its latest report in that snapshot.
    """
    event_time = F.col("actual_timestamp")
    previous_snapshot = time_bucket_start(
        event_time - F.lit(timedelta.resolution), interval
    )
    snapshot_times = F.array(
        *(previous_snapshot + F.lit(interval * (n + 1)) for n in range(ttl_snapshots))
    )
    conditions = {
        "late": has_status(LATE),
        "off_route": has_status(OFF_ROUTE),
        "terminated": is_flagged("train_terminated"),
    }
    latest_status_flags = [
        F.max(F.when(condition, event_time)).eqNullSafe(F.max(event_time)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        movements.filter(all_not_null("train_id", "actual_timestamp"))
        .withColumn("snapshot_at", F.explode(snapshot_times))
        .groupBy("snapshot_at", "train_id")
        .agg(*latest_status_flags)
        .filter(~F.col("terminated"))
        .groupBy("snapshot_at")
        .agg(
            F.count("*").alias("running_trains"),
            F.count_if("late").alias("late_trains"),
            F.count_if("off_route").alias("off_route_trains"),
        )
    )


def _build_journey_segments(movements: DataFrame) -> DataFrame:
    """Pair consecutive reports and add elapsed seconds (`taken`) and seconds over schedule (`overrun`)."""
    actual_seconds = seconds_between("actual_timestamp", "next.actual_timestamp")
    planned_seconds = seconds_between("planned_timestamp", "next.planned_timestamp")
    return pair_consecutive_reports(movements).withColumns(
        {"taken": actual_seconds, "overrun": actual_seconds - planned_seconds}
    )
