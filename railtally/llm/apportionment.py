"""Budget allocation: exact proportional shares with caps, and integer apportionment."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess until no share exceeds its cap.

    If the caps of all positive-weight entries sum to less than `total`, the remainder is unallocated.
    """
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    shares = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), remaining_budget * active_weights[i] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[i]
        remaining_weight = remaining_weight - active_weights[i]
    return shares


def allocate_sainte_lague(votes: Sequence[int | Fraction], seats: int) -> list[int]:
    """Allocate each seat to the highest quotient votes / (2 * seats so far + 1); ties go to the lowest index.

    Runtime does not grow with `seats`. Rounding with a common divisor allocates seats for all quotients
    above it in one step, leaving at most one seat per party to allocate individually.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    seats_per_vote = Fraction(max(0, 2 * seats - len(votes)), 2) / total_votes
    allocated = [
        math.floor(party_votes * seats_per_vote + Fraction(1, 2))
        for party_votes in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocated
