"""Locality-sensitive text fingerprints and a distance function for comparing them.

Based on Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but with a different hash
function, so digests are not TLSH-compatible. A fingerprint is 70 hex digits: a checksum (2), the
log of the length (2), two quartile ratios (1 each), and two bits for each of 128 byte-triplet
buckets, encoding the quartile that the bucket's count falls in.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.llm.text import map_text

NUM_BUCKETS = 128
WINDOW_BYTES = 5

# Texts at or beyond this distance are considered unrelated.
MAX_DISTANCE = 500

_HEADER_DIGITS = 6
_LENGTH_STEP = 1.5
_HEADER_PENALTY = 12
_CHUNK_BYTES = 1 << 16

# Tabulation hashing: a random table for each of a triplet's three bytes.
_HASH_TABLES = [
    bytes(byte % NUM_BUCKETS for byte in hashlib.shake_128(bytes([n])).digest(256))
    for n in range(3)
]


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a text column. There is no minimum length, and null is treated as empty text."""
    return map_text(digest, text, "string")


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 to `MAX_DISTANCE`, or null if either is null."""

    def parse_fields(start: int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(column, start + 1, digits), 16, 10).cast("long")
            for column in (left, right)
        ]

    def abs_diff(start: int, digits: int) -> Column:
        left_value, right_value = parse_fields(start, digits)
        return F.abs(left_value - right_value)

    # A difference of one may be due to rounding, so the penalty applies only to further steps.
    diffs = (abs_diff(2, 2), abs_diff(4, 1), abs_diff(5, 1))
    header_distance = F.least(abs_diff(0, 2), F.lit(1)) + sum(
        F.greatest(n, (n - 1) * _HEADER_PENALTY) for n in diffs
    )
    body_distance = sum(
        _quartile_distance(*parse_fields(_HEADER_DIGITS + start, 8))
        for start in range(0, NUM_BUCKETS // 2, 8)
    )
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.least(header_distance + body_distance, F.lit(MAX_DISTANCE)),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity score, from 1 for identical fingerprints to 0 at `MAX_DISTANCE`."""
    return 1 - difference(left, right) / MAX_DISTANCE


def digest(text: bytes) -> str:
    """Compute the hex fingerprint of a single text."""
    counts = bucket_counts(text)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    lower, median, upper = quartiles.tolist()
    body = (np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)).astype(
        np.uint8
    )
    log_length = round(math.log(len(text) + 1, _LENGTH_STEP))
    ratios = 15 * lower // max(upper, 1) << 4 | 15 * median // max(upper, 1)
    return (bytes([zlib.crc32(text) & 0xFF, log_length, ratios]) + body.tobytes()).hex()


def bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per hash bucket. Each byte forms a triplet with every pair of the four preceding bytes."""
    lookback = WINDOW_BYTES - 1
    padded = bytes(lookback) + text
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(text), _CHUNK_BYTES):
        chunk = padded[start : start + lookback + _CHUNK_BYTES]
        first, second, third = (
            np.frombuffer(chunk.translate(table), np.uint8) for table in _HASH_TABLES
        )
        for salt, (i, j) in enumerate(combinations(range(lookback), 2)):
            buckets = (
                first[i : i - lookback]
                ^ second[j : j - lookback]
                ^ third[lookback:]
                ^ salt
            )
            counts += np.bincount(buckets, minlength=NUM_BUCKETS)
    return counts


def _quartile_distance(left: Column, right: Column) -> Column:
    """Sum the absolute differences of sixteen two-bit quartile codes, scoring a difference of 3 as 6."""

    def low_bits(bits: Column) -> Column:
        return bits.bitwiseAND(0x55555555)

    def high_bits(bits: Column) -> Column:
        return low_bits(F.shiftright(bits, 1))

    changed = left.bitwiseXOR(right)
    both_changed = low_bits(changed).bitwiseAND(high_bits(changed))
    adjacent = both_changed.bitwiseAND(low_bits(left).bitwiseXOR(high_bits(left)))
    # Both bits differ for 0 vs 3, which scores 1 + 2 + 3 = 6, and for 1 vs 2, which scores 6 - 5 = 1.
    base_distance = F.bit_count(low_bits(changed)) + 2 * F.bit_count(high_bits(changed))
    return base_distance + 3 * F.bit_count(both_changed) - 5 * F.bit_count(adjacent)
