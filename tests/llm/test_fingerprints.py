"""Tests for fingerprints, with distances checked against a pure-Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from railtally.llm import fingerprints
from railtally.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    difference,
    digest,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import documents, random_sentence
from tests.support import evaluate_column_function, create_df, records


def decode_quartiles(hex_digest: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(hex_digest[6:])
        for shift in (6, 4, 2, 0)
    ]


def reference_difference(left: str, right: str) -> int:
    deltas = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((2, 4), (4, 5), (5, 6))
    ]
    header_distance = (left[:2] != right[:2]) + sum(
        delta if delta <= 1 else 12 * (delta - 1) for delta in deltas
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_quartiles(left), decode_quartiles(right))
    )
    return min(header_distance + body_distance, MAX_DISTANCE)


def test_counts_six_triplets_per_byte_regardless_of_chunk_size(monkeypatch):
    text = random_sentence(30_000).encode()
    baseline_counts = bucket_counts(text)
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", 1001)

    assert baseline_counts.sum() == 6 * len(text)
    assert np.array_equal(bucket_counts(text), baseline_counts)
    assert Counter(decode_quartiles(digest(text))) == dict.fromkeys(range(4), 32)


def test_difference_matches_reference_and_is_bounded(spark):
    rng = random.Random(5)
    digests = [
        digest(rng.randbytes(rng.choice([0, 3, 200, 260, 5000]))) for _ in range(60)
    ]
    pairs = [*zip(digests, digests[1:]), (digests[0], digests[0]), ("0" * 70, "f" * 70)]

    result_df = create_df(
        spark, [*pairs, (digests[0], None)], "a string, b string"
    ).select(difference(F.col("a"), F.col("b")).alias("difference"))

    assert [row["difference"] for row in records(result_df)] == [
        *(reference_difference(*pair) for pair in pairs),
        None,
    ]


def test_similarity_decreases_with_larger_edits(spark):
    text = random_sentence(400, "one")
    other = random_sentence(400, "other")
    edits = [
        text[:offset] + other[offset : len(text)]
        for offset in (len(text), len(text) - 60, len(text) // 2, 0)
    ]

    scores = evaluate_column_function(
        spark,
        edits,
        lambda edited: fingerprint_similarity(
            fingerprint(edited), F.lit(digest(text.encode()))
        ),
    )

    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0


def test_fingerprint_handles_edge_cases_and_covers_full_text(spark):
    long_text = random_sentence(200_000)

    null_fp, empty_fp, short_fp, duplicate_fp, long_fp, edited_fp = (
        evaluate_column_function(
            spark, [None, "", "é", "é", long_text, long_text + "!"], fingerprint
        )
    )

    assert null_fp == empty_fp != short_fp == duplicate_fp
    assert long_fp != edited_fp
    assert {len(fp) for fp in (null_fp, short_fp, long_fp)} == {70}
    assert (
        records(
            documents(spark, [], clashing="fingerprint").select(fingerprint("text"))
        )
        == []
    )
