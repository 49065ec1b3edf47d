"""Count range join matches without materializing the matching pairs."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.schemas import BIGINT, build_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About one in this many targets is in range of two blocks and is replicated to both.
_RANGES_PER_BLOCK = 8

# Groups are hash-partitioned, so each task needs several to balance the load.
_GROUPS_PER_TASK = 16


def count_in_range(
    rows: DataFrame,
    keys: Sequence[str],
    reach: int,
    totals_by: Sequence[str],
    parts: int,
) -> DataFrame:
    """Return partial sums of `pairs` and `lower`, grouped by the query rows' `totals_by` columns.

    Each row represents `count` rows and has an integer `position` and `value`. Rows with `seeks` set
    are queries and the rest are targets. A query pairs with every target that has the same `keys` and
    a position 0 to `reach` after its own. `lower` counts the pairs whose target value is less than the
    query value. Columns must not contain nulls.

    Each key's positions are bucketed into blocks, which are distributed over `parts` partitions. Each
    row is sent to at most two blocks, and the cost is O(n log n) regardless of the number of pairs.
    """
    block_size = _RANGES_PER_BLOCK * max(reach, 1)
    block, lookback = (
        pos - F.pmod(pos, block_size)
        for pos in (F.col("position"), F.col("position") - reach)
    )
    blocks = F.when(F.col("seeks") | (block == lookback), F.array(block)).otherwise(
        F.array(block, lookback)
    )
    cell_cols = [*keys, "block"]

    def count_group_pairs(table: pa.Table) -> pa.Table:
        pairs, lower = _count_pairs_in_cells(table, cell_cols, reach)
        queries = table.select(totals_by).filter(table["seeks"])
        counts = queries.append_column("pairs", pa.array(pairs)).append_column(
            "lower", pa.array(lower)
        )
        sums = counts.group_by(list(totals_by), use_threads=False).aggregate(
            [("pairs", "sum"), ("lower", "sum")]
        )
        return sums.select([*totals_by, "pairs_sum", "lower_sum"]).rename_columns(
            [*totals_by, "pairs", "lower"]
        )

    schema = StructType(
        [
            *(rows.schema[name] for name in totals_by),
            *build_schema(pairs=BIGINT, lower=BIGINT),
        ]
    )
    return (
        rows.withColumn("block", F.explode(blocks))
        .withColumn("part", F.pmod(F.xxhash64(*cell_cols), parts * _GROUPS_PER_TASK))
        .repartition(parts, "part")
        .groupBy("part")
        .applyInArrow(count_group_pairs, schema)
    )


def _count_pairs_in_cells(
    table: pa.Table, cell_cols: Sequence[str], reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's total and lower-valued pair counts within its cell (same keys and block)."""
    is_query, position, value, count = (
        table[name].to_numpy() for name in ("seeks", "position", "value", "count")
    )
    cell_ids = np.zeros(len(table), np.int64)
    for name in cell_cols:
        codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        cell_ids = np.unique(cell_ids * len(table) + codes, return_inverse=True)[1]

    # Sorting by cell and then position makes each query's targets contiguous.
    positions, ranks = np.unique(position[~is_query], return_inverse=True)
    bases = cell_ids * len(positions)
    sort_keys = bases[~is_query] + ranks
    order = np.argsort(sort_keys)
    start, end = (
        np.searchsorted(
            sort_keys[order],
            bases[is_query] + np.searchsorted(positions, position[is_query] + offset),
        )
        for offset in (0, max(reach + 1, 0))
    )
    weights = count[~is_query][order]
    cum_weights = _prefix_sums(weights)
    lower = _sum_weights_below(
        value[~is_query][order], weights, start, end, value[is_query]
    )
    return (
        count[is_query] * (cum_weights[end] - cum_weights[start]),
        count[is_query] * lower,
    )


def _sum_weights_below(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For each slice `start:end`, sum the weights of the values below its limit.

    As in a wavelet matrix, value ranks are stably partitioned one bit at a time. Each slice narrows to
    the ranks that share its limit's bit prefix and accumulates the weights of those found to be smaller.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    limits = np.searchsorted(distinct, limits)
    total = np.zeros(len(limits), np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        is_zero, limit_bit_set = (ranks >> bit) & 1 == 0, (limits >> bit) & 1 == 1
        cum_zeros, cum_zero_weights = _prefix_sums(is_zero), _prefix_sums(
            weights * is_zero
        )
        total += limit_bit_set * (cum_zero_weights[end] - cum_zero_weights[start])
        start, end = (
            np.where(limit_bit_set, cum_zeros[-1] + i - cum_zeros[i], cum_zeros[i])
            for i in (start, end)
        )
        order = np.argsort(~is_zero, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
