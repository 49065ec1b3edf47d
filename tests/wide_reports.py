"""Synthetic wide reports that are large enough to measurably affect shuffle size."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import utc_time, minutes, movements

REMARK_BYTES = 400


def make_wide_reports(spark: SparkSession, count: int) -> DataFrame:
    """Return `count` arrivals for one train, padding `platform` with random data to limit compression."""
    rng = random.Random(1)
    arrival_fields = {"train_id": "A", "loc_stanox": "1", "event_type": "ARRIVAL"}
    timestamp_fields = (
        dict.fromkeys(
            ("planned_timestamp", "actual_timestamp"), utc_time("00:00") + minutes(n)
        )
        for n in range(count)
    )
    return movements(
        spark,
        [
            arrival_fields
            | fields
            | {"platform": rng.randbytes(REMARK_BYTES // 2).hex()}
            for fields in timestamp_fields
        ],
    )
