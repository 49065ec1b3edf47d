"""Pack document pieces into training sequences without truncating any piece that fits.

Uses best-fit decreasing as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.joins import broadcast_if_small
from railtally.scratch import materialize

PIECES_PER_SHARD = 100_000


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and the start `offset` within that sequence.

    Pieces are hash-partitioned into shards that are packed independently, which bounds task memory
    at the cost of about one partially filled sequence per shard. Those tasks receive lengths, not
    payloads. Duplicate rows are packed separately, and ties on length follow input order. Rows whose
    length is null, negative or greater than `capacity` get nulls in both columns.
    """
    keyed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")
        )
    )
    num_shards = max(1, math.ceil(keyed_pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        bin_ids, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"key": shard["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = materialize(
        keyed_pieces.select(
            "key",
            F.col("row.length").cast("long"),
            F.pmod(F.xxhash64("key"), num_shards),
        )
        .toDF("key", "length", "shard")
        .filter(F.col("length").between(0, capacity))
        .groupBy("shard")
        .applyInArrow(pack_shard, "key long, sequence_id long, offset long")
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        keyed_pieces.join(broadcast_if_small(assignments), "key", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its `doc_ids`, piece `lengths` and concatenated token `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that fits it. Return bin IDs and offsets."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, num_bins = _OpenBins(capacity), 0
    sort_indices = np.argsort(-lengths, kind="stable")
    for index, length in zip(sort_indices.tolist(), lengths[sort_indices].tolist()):
        if open_bins.most_room >= length:
            bin_id, free_space = open_bins.take_tightest(length)
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bin_ids[index], offsets[index] = bin_id, capacity - free_space
        open_bins.put(bin_id, free_space - length)
    return bin_ids, offsets


class _OpenBins:
    """Open bins bucketed by free space, with a max segment tree over the buckets for best-fit lookups."""

    _NONE = -1

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [self._NONE] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    @property
    def most_room(self) -> int:
        return self._tree[1]

    def put(self, bin_id: int, free_space: int) -> None:
        self._with_room[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int]:
        """Pop a bin with the least free space that fits `length`, and return its ID and free space."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set_leaf(free_space, self._NONE)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
