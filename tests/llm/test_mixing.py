"""Tests for source mixing, with apportionment checked against a seat-by-seat reference allocation."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from railtally.llm.mixing import MixConfig, mix_sources, repeat_documents
from tests.llm.corpus import with_dummy_columns
from tests.support import row_multiset, create_df, records

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1).filter(any), st.integers(0, 120))
def test_sainte_lague_allocates_seats_by_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1

    assert allocate_sainte_lague(votes, seats) == expected


def test_sainte_lague_scales_to_large_seat_counts():
    assert allocate_sainte_lague([1, 2, 3], 6 * 10**15) == [
        10**15,
        2 * 10**15,
        3 * 10**15,
    ]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [1, 1, 2, 0], [100, 28, 10, 100]) == [
        62,
        28,
        10,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [5, 0]) == [5, 0]


def test_source_totals_are_near_targets_regardless_of_partitioning(spark):
    rng = random.Random(9)
    sources = (
        ["hot"] * 600
        + ["mid"] * 150
        + [None] * 120
        + ["tiny"] * 6
        + ["unweighted"] * 30
    )
    docs_df = create_df(
        spark,
        [(n, source, rng.randint(0, 90)) for n, source in enumerate(sources)],
        DOC_SIZE_SCHEMA,
    )
    config = MixConfig(
        {"hot": 1, "mid": 2, None: 1, "tiny": 3}, block_tokens=16, blocks_per_shard=200
    )

    mixed_df = mix_sources(docs_df, config)

    rows = records(mixed_df)
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row["source"]] += row["taken"]
    targets, sizes = (
        {row["source"]: row[name] for row in rows} for name in ("target", "source_size")
    )
    assert (targets["tiny"], targets["unweighted"]) == (3 * sizes["tiny"], 0)
    assert (
        targets["hot"]
        == targets[None]
        == targets["mid"] / 2
        == (sum(sizes.values()) - targets["tiny"]) / 4
    )
    assert all(
        abs(sampled_tokens[source] - target) <= 16 for source, target in targets.items()
    )
    assert all(
        0 <= row["taken"] <= (1 if row["source"] == "hot" else 3) * row["size"]
        for row in rows
    )
    assert sum(row["taken"] % row["size"] > 0 for row in rows if row["size"]) < 40
    assert (
        row_multiset(mix_sources(docs_df.repartition(5), config))
        == row_multiset(mixed_df)
        != row_multiset(mix_sources(docs_df, replace(config, seed=1)))
    )


def test_counts_edge_case_rows_and_repeats_whole_documents(spark):
    rows = [
        (1, "a", 64),
        (1, "a", 64),
        (None, "a", 640_000),
        (2, "a", None),
        (3, "a", -5),
        (4, "b", 0),
    ]
    docs_df = with_dummy_columns(
        create_df(spark, rows, DOC_SIZE_SCHEMA), "taken shard start row name"
    )

    mixed_df = mix_sources(docs_df, MixConfig({"a": 1, "b": 1}, budget=2 * 640_128))

    assert row_multiset(mixed_df, "doc_id", "taken") == {
        (1, 128): 2,
        (None, 1_280_000): 1,
        (2, 0): 1,
        (3, 0): 1,
        (4, 0): 1,
    }
    assert row_multiset(repeat_documents(mixed_df), "doc_id", "shard") == {
        (1, "junk"): 4,
        (None, "junk"): 2,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        records(mix_sources(create_df(spark, [], DOC_SIZE_SCHEMA), MixConfig({}))) == []
    )
