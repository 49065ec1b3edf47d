"""Parse raw NDJSON lines into typed movements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.json_text import parse_object, with_pushdown_barrier
from railtally.functions.times import from_iso_text
from railtally.schemas import MOVEMENT_FIELDS, TIME_FIELDS, string_schema


def parse_timestamp_fields(records: DataFrame) -> DataFrame:
    """Parse any time fields present from ISO strings into timestamps. Invalid values become null."""
    return records.withColumns(
        {
            name: from_iso_text(F.col(name))
            for name in TIME_FIELDS
            if name in records.columns
        }
    )


def parse_movement_lines(
    lines: DataFrame, fields: Sequence[str] = MOVEMENT_FIELDS, *, keep_broken: bool
) -> DataFrame:
    """Replace each row's `line_text` with the typed movement fields parsed from it.

    A line is malformed unless it is a single JSON object. With `keep_broken`, a malformed line becomes
    a row of nulls so that the data tests report it; otherwise it is dropped.
    """
    record = parse_object(F.col("line_text"), string_schema(fields))
    parsed = lines.withColumn("record", with_pushdown_barrier(record))
    if not keep_broken:
        parsed = parsed.filter(F.col("record").isNotNull())
    return parse_timestamp_fields(
        parsed.select("record.*", *lines.drop("line_text").columns)
    )
