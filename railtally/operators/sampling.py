"""Stratified random sampling with a fixed sample size per stratum."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.scratch import materialize

# The probability that a stratum has too few candidates is below e ** -_OVERSAMPLING_MARGIN (Chernoff bound).
_OVERSAMPLING_MARGIN = 60


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows (or all, if fewer) from each stratum without replacement, and add `weight`.

    Null is its own stratum, and each stratum's weights sum to its row count. Each row gets a random
    sort key, and the rows with the smallest keys are selected. Keys too large to be selected are
    filtered out during the scan (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
    2013), so only a small multiple of `size` rows per stratum is shuffled and sorted.
    """
    stratum_counts = materialize(
        df.groupBy(F.col(stratum_col).alias("stratum")).agg(
            F.count("*").alias("stratum_rows")
        )
    )
    oversample_size = (
        size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * size)
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        df.withColumn("ticket", F.rand(seed))
        .join(stratum_counts, F.col(stratum_col).eqNullSafe(F.col("stratum")))
        .filter(F.col("ticket") * F.col("stratum_rows") <= oversample_size)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(stratum_col).orderBy("ticket")),
        )
        .filter(F.col("place") <= size)
        .select(*df.columns, weight.alias("weight"))
    )
