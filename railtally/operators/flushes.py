"""Split a recorded stream into flushes triggered by a record count or a timeout.

Each flush boundary depends on all earlier flushes. However, the first flush of an hour can start at
only a few offsets: those reachable by a flush carried over from the previous hour. Each hourly block
therefore computes its exit offset for every possible entry offset, and chaining these transitions
gives each block its actual entry offset. Messages are pre-aggregated by timestamp, and individual
messages are ranked only within a timestamp.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.times import HOUR
from railtally.scratch import ScratchSpace

_MICROSECOND = timedelta(microseconds=1)


def assign_flush_numbers(
    df: DataFrame,
    time_col: str,
    order_by: Column | str,
    max_records: int,
    timeout: timedelta,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a 1-based `flush_no`, with arrival order defined by `time_col` and then `order_by`.

    The first row of a flush starts its timer. The flush closes at `max_records` rows or when `timeout`
    expires; a row arriving exactly at the deadline starts the next one. Rows with a null timestamp get 0.
    """
    timeout_micros = timeout // _MICROSECOND
    block_micros = max(timeout, HOUR) // _MICROSECOND

    def index_block(ts_counts: pa.Table) -> tuple:
        """Return a block's own timestamps, their row offsets, its row count, and a next-flush-offset function."""
        ts_counts = ts_counts.sort_by("tick")
        timestamps = ts_counts["tick"].to_numpy()
        offsets = np.append(0, np.cumsum(ts_counts["count"].to_numpy()))
        block_end = np.searchsorted(
            timestamps, (ts_counts["block"][0].as_py() + 1) * block_micros
        )
        timeout_offsets = offsets[
            np.searchsorted(timestamps, timestamps + timeout_micros)
        ]

        def find_next_start(start: np.ndarray) -> np.ndarray:
            return np.minimum(
                start + max_records,
                timeout_offsets[np.searchsorted(offsets, start, "right") - 1],
            )

        return (
            timestamps[:block_end],
            offsets[:block_end],
            offsets[block_end],
            find_next_start,
        )

    def compute_transitions(ts_counts: pa.Table) -> pa.Table:
        _, _, num_rows, find_next_start = index_block(ts_counts)
        starts = np.arange(min(max_records, num_rows + 1))
        flush_counts = np.zeros_like(starts)
        while (in_block := starts < num_rows).any():
            starts[in_block] = find_next_start(starts[in_block])
            flush_counts += in_block
        return pa.table(
            {
                "block": ts_counts["block"][:1],
                "exits": [starts - num_rows],
                "flushes": [flush_counts],
            }
        )

    def compute_flush_states(ts_counts: pa.Table) -> pa.Table:
        timestamps, offsets, num_rows, find_next_start = index_block(ts_counts)
        entry_offset, prior_flushes = entry_states[ts_counts["block"][0].as_py()]
        starts = [entry_offset]
        while starts[-1] < num_rows:
            starts.append(find_next_start(starts[-1]))
        idx = np.searchsorted(starts, offsets)
        return pa.table(
            {
                "tick": timestamps,
                "opened": prior_flushes + idx,
                "room": np.array(starts)[idx] - offsets,
            }
        )

    # Each block also receives the later timestamps that its last flush could include.
    lookback = [F.col("tick"), F.col("tick") - timeout_micros]
    block_ids = F.array(
        *(
            ((ts - F.pmod(ts, block_micros)) / block_micros).cast("long")
            for ts in lookback
        )
    )
    counts = scratch.table(
        df.groupBy(F.unix_micros(time_col).alias("tick")).count().dropna()
    )
    blocks = counts.withColumn("block", F.explode(F.array_distinct(block_ids))).groupBy(
        "block"
    )

    entry_states, entry_offset, prior_flushes = {}, 0, 0
    transitions = blocks.applyInArrow(
        compute_transitions, "block long, exits array<long>, flushes array<long>"
    )
    for block, exits, flush_counts in zip(
        *transitions.toArrow().sort_by("block").columns
    ):
        entry_states[block.as_py()] = entry_offset, prior_flushes
        entry_offset, prior_flushes = (
            exits[entry_offset].as_py(),
            prior_flushes + flush_counts[entry_offset].as_py(),
        )

    flush_states = scratch.table(
        blocks.applyInArrow(compute_flush_states, "tick long, opened long, room long")
    )
    overflow = F.row_number().over(
        Window.partitionBy("tick").orderBy(order_by)
    ) - F.col("room")
    flush_no = F.col("opened") + F.ceil(F.greatest(overflow, F.lit(0)) / max_records)
    return (
        df.withColumn("tick", F.unix_micros(time_col))
        .join(flush_states, "tick", "left")
        .select(*df.columns, F.coalesce(flush_no, F.lit(0)).alias("flush_no"))
    )
