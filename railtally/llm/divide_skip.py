"""T-occurrence search: find the records that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). Lists are weighted here because identical lists are collapsed into one.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# The paper's mu. It is small because a vectorised binary search is far cheaper than a heap operation.
_PROBE_COST = 0.001

# Number of long lists to probe between rounds of candidate pruning.
_LISTS_PER_PROBE = 64


class InvertedIndex:
    """Sorted posting lists, built from `list_ids` and `records`, parallel arrays of zero-based ids."""

    def __init__(self, list_ids: np.ndarray, records: np.ndarray) -> None:
        self._stride = int(records.max()) + 1
        self._postings = np.sort(list_ids * self._stride + records)
        self._records = self._postings % self._stride
        self._lengths = np.bincount(list_ids)
        self._bounds = [0, *np.cumsum(self._lengths).tolist()]

    def __getitem__(self, list_id: int) -> np.ndarray:
        return self._records[self._bounds[list_id] : self._bounds[list_id + 1]]

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        eligible: np.ndarray,
        required_overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `eligible` records that meet their `required_overlaps`, along with their overlaps.

        A record's overlap is the total weight of the lists in `list_ids` that contain it. The long
        lists' combined weight is below every required overlap, so each match appears in a short list.
        Only the short lists are merged; the long ones are probed for the resulting candidates.
        """
        threshold = int(required_overlaps[eligible].min())
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = int(
            np.searchsorted(
                np.cumsum(weights), min(max_long_weight, threshold - 1), "right"
            )
        )
        unprobed_weight = int(weights[:n_long].sum())

        short_lists = [
            records[eligible[records]].tolist()
            for records in map(self.__getitem__, list_ids[n_long:])
        ]
        merged = list(
            merge_skip(
                short_lists, weights[n_long:].tolist(), threshold - unprobed_weight
            )
        )
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        while True:
            can_match = overlaps + unprobed_weight >= required_overlaps[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not n_long or not len(candidates):
                return candidates, overlaps
            batch = slice(max(0, n_long - _LISTS_PER_PROBE), n_long)
            overlaps = overlaps + weights[batch] @ self._holds(
                list_ids[batch], candidates
            )
            n_long, unprobed_weight = batch.start, unprobed_weight - int(
                weights[batch].sum()
            )

    def _holds(self, list_ids: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each list contains each record, using binary search."""
        keys = list_ids[:, None] * self._stride + records
        return (
            self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
            == keys
        )


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted lists, yielding (record, total weight) for each record that reaches `threshold`."""
    heap = [
        (records[0], list_id, 0)
        for list_id, records in enumerate(posting_lists)
        if records
    ]
    heapq.heapify(heap)
    while heap:
        record, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == record:
            weight += weights[heap[0][1]]
            popped.append(heapq.heappop(heap))
        if weight >= threshold:
            yield record, weight
            resume_at = record + 1
        else:
            # Lists whose combined weight is below the threshold can safely skip to the next list's head.
            while heap and (weight := weight + weights[heap[0][1]]) < threshold:
                popped.append(heapq.heappop(heap))
            if not heap:
                return
            resume_at = heap[0][0]
        for _, list_id, offset in popped:
            offset = bisect_left(posting_lists[list_id], resume_at, offset)
            if offset < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][offset], list_id, offset))
