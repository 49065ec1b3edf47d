"""Test the sequence, percentile, sampling and itemset operators against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from railtally.operators import percentiles, sequences
from railtally.operators.itemsets import frequent_itemsets
from railtally.operators.sampling import stratified_sample
from tests.support import utc_time, row_multiset, create_df, minutes, records

SKEW_SPLIT_CONFIGS = [
    sequences.SkewSplitConfig(),
    sequences.SkewSplitConfig(max_rows=0, block=minutes(1)),
    sequences.SkewSplitConfig(max_rows=20, block=minutes(20)),
    sequences.SkewSplitConfig(max_rows=20, block=minutes(100_000)),
]


def make_histories() -> dict[str, list[tuple]]:
    """Return sorted (time, value) rows for a hot key with ties, sparse keys and a single-row key."""
    rng = random.Random(3)

    def make_history(size: int, values: str) -> list[tuple]:
        times = (utc_time("00:00") + minutes(rng.randrange(200)) for _ in range(size))
        return sorted({(time, rng.choice(values)) for time in times})

    return {
        "busy": make_history(300, "aaaaaabc"),
        "steady": make_history(30, "a"),
        "sparse": make_history(6, "ab"),
        "": make_history(1, "b"),
    }


@pytest.fixture
def events(spark):
    rows = [(key, *row) for key, history in make_histories().items() for row in history]
    rows += rows[::3]
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, "key string, t timestamp, v string")


@pytest.mark.parametrize("splitting", SKEW_SPLIT_CONFIGS)
def test_next_row_is_found_across_blocks(events, splitting):
    expected = Counter(
        (key, *row, *next_row)
        for key, history in make_histories().items()
        for row, next_row in zip(history, [*history[1:], (None, None)])
    )
    with_next_df = sequences.with_next_values(events, "key", ["t", "v"], splitting)
    result_df = with_next_df.select("key", "t", "v", "next.*").toDF(
        "key", "t", "v", "next_t", "next_v"
    )
    assert row_multiset(result_df) == expected


@pytest.mark.parametrize("splitting", SKEW_SPLIT_CONFIGS)
def test_runs_continue_across_blocks(events, splitting):
    expected = Counter()
    for key, history in make_histories().items():
        runs = [
            (value, [t for t, _ in rows])
            for value, rows in groupby(history, lambda r: r[1])
        ]
        for (value, times), (next_value, _) in zip(runs, [*runs[1:], (None, None)]):
            expected[key, value, times[0], times[-1], len(times), next_value] += 1
    assert row_multiset(sequences.runs(events, "key", "t", "v", splitting)) == expected


def test_merge_spans_respects_max_gap_with_nested_spans(spark):
    intervals = [
        ("08:00", "10:00"),
        ("08:10", "08:20"),
        ("10:30", "10:30"),
        ("11:00:00.001", "11:05"),
    ]
    spans_df = create_df(
        spark,
        [("A", utc_time(start), utc_time(end)) for start, end in intervals],
        "key string, started_at timestamp, ended_at timestamp",
    )
    assert sorted(
        row_multiset(sequences.merge_spans(spans_df, "key", minutes(30), F.count("*")))
    ) == [
        ("A", utc_time("08:00"), utc_time("10:30"), 3),
        ("A", utc_time("11:00:00.001"), utc_time("11:05"), 1),
    ]


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(5)
    groups = {
        str(n): [rng.randint(-9, 90) for _ in range(n)] for n in (1, 2, 10, 100, 101)
    }
    groups[None] = list(range(200))
    df = create_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v long",
    )
    percentile_levels = (1, 7, 50, 90, 99, 100)

    grouped_histogram = percentiles.build_histogram(df, "k", F.col("v")).groupBy("k")
    result_df = grouped_histogram.agg(
        percentiles.mean(), *map(percentiles.percentile, percentile_levels)
    )

    assert set(row_multiset(result_df)) == {
        (
            k,
            sum(v) / len(v),
            *(
                sorted(v)[math.ceil(Fraction(p * len(v), 100)) - 1]
                for p in percentile_levels
            ),
        )
        for k, v in groups.items()
    }


def test_stratified_sample_has_exact_size_and_is_uniform(spark):
    stratum = F.when(F.col("id") < 50_000, "large").when(F.col("id") < 50_007, "small")
    df = spark.range(50_507).withColumn("group", stratum)

    sample = records(stratified_sample(df, "group", size=400, seed=11))

    assert Counter((r["group"], r["weight"]) for r in sample) == {
        ("large", 125.0): 400,
        ("small", 1.0): 7,
        (None, 1.25): 400,
    }
    assert len({r["id"] for r in sample}) == len(sample)
    quartile_counts = Counter(
        r["id"] // 12_500 for r in sample if r["group"] == "large"
    )
    assert all(65 <= quartile_counts[n] <= 135 for n in range(4))


def test_frequent_itemsets_handles_basket_containing_all_items(spark):
    rng = random.Random(9)
    baskets = [
        set(rng.choices("aaabbbccddefgh", k=rng.randint(1, 6))) for _ in range(99)
    ]
    baskets.append({*"abcdefgh", *map(str, range(2_000))})
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket] * 2

    result_df = frequent_itemsets(
        create_df(spark, rows, "basket int, item string"), 3, Fraction(7, 100), 3
    )

    def count_support(items):
        return sum(basket >= set(items) for basket in baskets)

    expected = {
        (items, count_support(items)): count_support(items)
        / 100
        / math.prod(count_support(i) / 100 for i in items)
        for size in (2, 3)
        for items in combinations("abcdefgh", size)
        if count_support(items) >= 7
    }
    assert any(count == 7 for _, count in expected)
    assert {
        (items, count): lift for items, count, lift in row_multiset(result_df)
    } == pytest.approx(expected)
