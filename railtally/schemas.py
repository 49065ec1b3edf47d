"""Explicit schemas for everything the library reads, so schema inference is never needed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
BIGINT = LongType()

# The fields of a movement report, in table column order.
MOVEMENT_FIELDS = (
    "actual_timestamp",
    "auto_expected",
    "correction_ind",
    "current_train_id",
    "delay_monitoring_point",
    "direction_ind",
    "division_code",
    "event_source",
    "event_type",
    "gbtt_timestamp",
    "line_ind",
    "loc_stanox",
    "next_report_run_time",
    "next_report_stanox",
    "offroute_ind",
    "original_loc_stanox",
    "original_loc_timestamp",
    "planned_event_type",
    "planned_timestamp",
    "platform",
    "reporting_stanox",
    "route",
    "timetable_variation",
    "toc_id",
    "train_id",
    "train_file_address",
    "train_service_code",
    "train_terminated",
    "variation_status",
)
TIME_FIELDS = tuple(name for name in MOVEMENT_FIELDS if name.endswith("_timestamp"))
HOUR_COLUMNS = ("dt", "hour")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, STRING))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


# Keep codes and flags as strings: their leading zeros and exact spelling are significant.
_MOVEMENT_TYPES = {
    name: TIMESTAMP if name in TIME_FIELDS else STRING for name in MOVEMENT_FIELDS
}

MOVEMENT_SCHEMA = build_schema(**_MOVEMENT_TYPES)
HOURLY_MOVEMENT_SCHEMA = build_schema(**_MOVEMENT_TYPES, dt=STRING, hour=STRING)
PROCESSED_MOVEMENT_SCHEMA = build_schema(file_path=STRING, **_MOVEMENT_TYPES)
COMPANY_SCHEMA = build_schema(toc_id=STRING, company_name=STRING)
CSV_LINE_SCHEMA = build_schema(line_no=BIGINT, line_text=STRING)
FRAME_SCHEMA = build_schema(
    frame_id=BIGINT, message_id=STRING, received_at=TIMESTAMP, frame_body=STRING
)
MESSAGE_SCHEMA = build_schema(
    message_offset=BIGINT, broker_time=TIMESTAMP, payload=BinaryType()
)
PARTITIONED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, *build_schema(topic_partition=BIGINT)]
)
RAW_LINE_SCHEMA = build_schema(file_path=STRING, landed_at=TIMESTAMP, line_text=STRING)
REFRESH_REQUEST_SCHEMA = build_schema(
    run_id=BIGINT,
    process_date=STRING,
    process_hour=STRING,
    started_at=TIMESTAMP,
    run_type=STRING,
)
REFRESH_RUN_SCHEMA = StructType(
    [*REFRESH_REQUEST_SCHEMA, *build_schema(outcome=STRING, row_count=BIGINT)]
)
