"""Losslessly pack many short string columns into one to reduce shuffle and sort size.

Each string in a shuffled or sorted row takes at least 16 bytes, several times the length of a code or flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _NULL = "\x1f", "\x1e"


def join_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with one delimited string. Rows that would not round-trip fall back to an array."""
    if not columns:
        return rows
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(name, F.lit(_NULL)) for name in columns)
    )
    combined = F.col("_spaced")
    can_pack = F.col("_fits")
    return (
        rows.withColumn("_spaced", F.concat_ws(" ", *columns))
        .withColumn(
            "_fits",
            F.is_valid_utf8(combined)
            & ~combined.contains(_SEPARATOR)
            & ~combined.contains(_NULL),
        )
        .withColumns(
            {
                "_joined": F.when(can_pack, packed),
                "_apart": F.when(~can_pack, F.array(*columns)),
            }
        )
        .drop("_spaced", "_fits", *columns)
    )


def split_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `join_texts`, appending them to the end of the schema."""
    if not columns:
        return rows
    values = F.col("_texts")
    is_fallback = F.isnull("_joined")
    return (
        rows.withColumn("_texts", F.coalesce("_apart", F.split("_joined", _SEPARATOR)))
        .withColumns(
            {
                name: F.when(is_fallback | (values[i] != _NULL), values[i])
                for i, name in enumerate(columns)
            }
        )
        .drop("_joined", "_apart", "_texts")
    )
