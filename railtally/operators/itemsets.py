"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.scratch import materialize


def frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: Fraction, max_size: int
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` items in a DataFrame of `basket`, `item` rows.

    Returns the sorted `items`, their `basket_count`, and `lift`: the itemset's observed support
    divided by the support expected if its items were independent.

    Infrequent items are dropped before grouping by basket. The number of frequent items is at most
    the mean basket size divided by `min_support`, which bounds even the largest basket. Itemsets are
    then grown only from frequent prefixes. MLlib's PrefixSpan does this when each basket is a
    single-element sequence, and unlike FPGrowth it supports a maximum pattern length.
    """
    basket_items = materialize(df.select("basket", "item").distinct())
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_count)
    )
    baskets = materialize(
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
        .select(F.array("items").alias("sequence"))
    )

    # PrefixSpan uses ceil(minSupport * basket count); subtracting 0.5 guards against floating-point error.
    prefix_span = PrefixSpan(
        minSupport=min(1.0, (min_count - 0.5) / max(1, baskets.count())),
        maxPatternLength=max_size,
    )
    itemsets = (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(
            F.sort_array(F.flatten("sequence")).alias("items"),
            F.col("freq").alias("basket_count"),
        )
        .filter((F.size("items") > 1) & (F.col("basket_count") >= min_count))
    )
    expected_count = F.product(F.col("support") / num_baskets) * num_baskets
    return (
        itemsets.withColumn("item", F.explode("items"))
        .join(frequent_items, "item")
        .groupBy("items", "basket_count")
        .agg((F.col("basket_count") / expected_count).alias("lift"))
    )
