"""Compare top-k search with a brute-force ranking of all pairs."""

from __future__ import annotations

import math
import random

from railtally.llm.top_k import quantize, top_k_search
from tests.llm.corpus import with_dummy_columns
from tests.support import row_multiset, create_df

DENSE_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def test_tiled_search_matches_brute_force_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(6)
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(0, 12 * 10**9, 10**9), vec_id % 6)
        }
        for vec_id in rng.sample(range(-50, 500), 90)
    }
    vectors_df = create_df(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
        SPARSE_SCHEMA,
    )

    def rank_candidates(query_id: int) -> list[tuple[int, int]]:
        scores = {
            vec_id: sum(
                w * vector.get(term, 0) for term, w in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
        }
        return sorted(
            ((vec_id, score) for vec_id, score in scores.items() if vec_id != query_id),
            key=lambda x: (-x[1], x[0]),
        )

    result_df = top_k_search(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        7,
        queries_per_block=8,
        candidates_per_block=25,
    )

    assert row_multiset(result_df) == {
        (query_id, rank, *hit): 1
        for query_id in vectors
        if query_id % 3 == 0
        for rank, hit in enumerate(rank_candidates(query_id)[:7], 1)
    }


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0, 9.0]),
        (2, []),
        (3, [-1.0]),
        (3, [-2.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        with_dummy_columns(
            create_df(spark, valid_rows + invalid_rows, DENSE_SCHEMA), "entries terms"
        )
    )
    vectors_df = with_dummy_columns(vectors_df, "query_block score")

    result_df = top_k_search(
        vectors_df.filter("vec_id IN (0, 6)"), vectors_df, candidates_per_block=1
    )

    assert row_multiset(result_df) == {
        (0, 1, 1, 1024 * 512 - 1024): 1,
        (0, 2, 2, 0): 1,
        (0, 3, 3, -1024 * 1024): 1,
    }


def test_large_components_are_scored_without_overflow(spark):
    large_value = 2.0**40
    vectors_df = quantize(
        create_df(
            spark,
            [
                (0, [large_value, large_value]),
                (1, [1.0]),
                (2, [large_value, -large_value]),
                (3, [3e38]),
            ],
            DENSE_SCHEMA,
        )
    )

    result_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df)

    assert row_multiset(result_df) == {
        (0, 1, 3, 2**63 - 1): 1,
        (0, 2, 1, 2**60): 1,
        (0, 3, 2, 0): 1,
    }


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = create_df(spark, [], SPARSE_SCHEMA)
    single_row_df = create_df(spark, [(1, [1], [1])], SPARSE_SCHEMA)

    assert (
        row_multiset(top_k_search(empty_df, single_row_df))
        == row_multiset(top_k_search(single_row_df, empty_df))
        == {}
    )
