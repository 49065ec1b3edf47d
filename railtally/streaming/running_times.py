"""Live running times, computed by joining departures to arrivals at the next reporting point."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import ARRIVAL, DEPARTURE, all_non_empty, all_not_null
from railtally.functions.times import seconds_between, time_bucket_start
from railtally.operators.joins import sharing_keys
from railtally.schemas import BIGINT, TIMESTAMP, STRING, build_schema
from railtally.sources.keyed_table import KeyedTable, collect_date_partitions
from railtally.streaming.job import StreamJob
from railtally.streaming.sinks import merge_batches

RUN_SCHEMA = build_schema(
    train_id=STRING,
    from_stanox=STRING,
    to_stanox=STRING,
    departed_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
    run_seconds=BIGINT,
)

# A call is a departure towards `to_stanox`, or an arrival there if `from_stanox` is null.
_CALL_SCHEMA = build_schema(
    train_id=STRING, from_stanox=STRING, to_stanox=STRING, seen_at=TIMESTAMP
)
_APPROACH_KEY = ("train_id", "to_stanox")


def running_times(
    movements: DataFrame, job_dir: str, max_run_time: timedelta = timedelta(minutes=60)
) -> StreamJob:
    """Maintain a table of departures joined to every matching arrival within `max_run_time`.

    An unmatched departure has a null arrival until a match is found. Either side may be received
    first. Each batch recomputes only the departures that its calls can affect, and reads only
    the date partitions within `max_run_time` of those calls.
    """
    spark = movements.sparkSession
    calls_table = KeyedTable(
        spark, f"{job_dir}/calls", _CALL_SCHEMA, tuple(_CALL_SCHEMA.names), "seen_at"
    )
    runs_table = KeyedTable(
        spark, f"{job_dir}/table", RUN_SCHEMA, tuple(RUN_SCHEMA.names), "departed_at"
    )

    def merge_batch(new_calls: DataFrame, version: int) -> None:
        start_date, end_date = (
            F.to_date(F.col("seen_at") + F.lit(offset))
            for offset in (-max_run_time, max_run_time)
        )
        partition_dates = collect_date_partitions(
            new_calls.select(F.explode(F.sequence(start_date, end_date)).alias("day")),
            "day",
        )
        stored_calls = sharing_keys(
            calls_table.read(version - 1, partition_dates), new_calls, *_APPROACH_KEY
        )
        combined_calls = new_calls.unionByName(stored_calls.subtract(new_calls))

        # Stored matches are final, even if the arrival is outside the date partitions that were read.
        stored_runs = sharing_keys(
            runs_table.read(version - 1, partition_dates), new_calls, *_APPROACH_KEY
        )
        matched_runs = stored_runs.filter(all_not_null("arrived_at"))
        stale_unmatched_runs = matched_runs.withColumns(
            {"arrived_at": F.lit(None), "run_seconds": F.lit(None)}
        )
        new_runs = _exclude_runs(
            _join_departures_to_arrivals(combined_calls, max_run_time),
            matched_runs.unionByName(stale_unmatched_runs),
        )
        runs_table.replace(
            version, stored_runs.filter(~all_not_null("arrived_at")), new_runs
        )
        calls_table.commit(version, new_calls)

    return StreamJob(
        [merge_batches(movements, job_dir, _distinct_calls, merge_batch)],
        runs_table.read,
    )


def _distinct_calls(movements: DataFrame) -> DataFrame:
    is_departure = (F.col("event_type") == DEPARTURE) & all_non_empty(
        "next_report_stanox"
    )
    current_stanox = F.col("loc_stanox")
    next_stanox = F.col("next_report_stanox")
    return (
        movements.filter(
            all_non_empty("train_id", "loc_stanox") & all_not_null("actual_timestamp")
        )
        .filter(is_departure | (F.col("event_type") == ARRIVAL))
        .select(
            "train_id",
            F.when(is_departure, current_stanox).alias("from_stanox"),
            F.when(is_departure, next_stanox)
            .otherwise(current_stanox)
            .alias("to_stanox"),
            F.col("actual_timestamp").alias("seen_at"),
        )
        .distinct()
    )


def _exclude_runs(runs: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    row_struct = F.struct(*RUN_SCHEMA.names)
    return runs.join(
        excluded_runs.select(row_struct.alias("other")),
        row_struct == F.col("other"),
        "left_anti",
    )


def _join_departures_to_arrivals(
    calls: DataFrame, max_run_time: timedelta
) -> DataFrame:
    """Run the range join as a time-bucket equi-join: an arrival can only match its own or the previous bucket."""
    departures = calls.filter(all_not_null("from_stanox")).withColumnRenamed(
        "seen_at", "departed_at"
    )
    arrival_bucket = time_bucket_start("seen_at", max_run_time)
    arrivals = calls.filter(~all_not_null("from_stanox")).select(
        F.col("train_id").alias("arriving_train"),
        F.col("to_stanox").alias("arrival_stanox"),
        F.col("seen_at").alias("arrived_at"),
        F.explode(F.array(arrival_bucket, arrival_bucket - F.lit(max_run_time))).alias(
            "answered_slot"
        ),
    )
    departed_at = F.col("departed_at")
    join_conditions = [
        F.col("train_id") == F.col("arriving_train"),
        F.col("to_stanox") == F.col("arrival_stanox"),
        time_bucket_start(departed_at, max_run_time) == F.col("answered_slot"),
        F.col("arrived_at").between(departed_at, departed_at + F.lit(max_run_time)),
    ]
    return (
        departures.join(arrivals, join_conditions, "left")
        .withColumn("run_seconds", seconds_between("departed_at", "arrived_at"))
        .select(RUN_SCHEMA.names)
    )
