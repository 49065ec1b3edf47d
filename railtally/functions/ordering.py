"""Sort keys for selecting the top row per group with `min_by` instead of a window function.

Partial aggregation runs before the shuffle, so skewed groups add no extra cost.
Structs compare field by field, ascending with nulls first; these keys provide other orderings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last_key(column: str) -> Column:
    """Return a key that sorts a column ascending, with nulls last."""
    return F.struct(
        F.col(column).isNull().alias("absent"), F.col(column).alias("value")
    )


def timestamp_desc_key(column: str) -> Column:
    """Return a key that sorts a timestamp column descending, with nulls last."""
    return F.struct(
        F.col(column).isNull().alias("absent"), (-F.unix_micros(column)).alias("value")
    )
