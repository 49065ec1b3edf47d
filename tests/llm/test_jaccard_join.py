"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm.divide_skip import InvertedIndex, merge_skip
from railtally.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests import brute_force
from tests.llm.corpus import collect_by_id, documents, random_words, random_sentence
from tests.support import row_multiset

WEIGHTED_LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 15), min_size=1).map(sorted), st.integers(1, 5)),
    min_size=1,
    max_size=90,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(
    texts: list[str | None], config: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, config.width) for text in texts]
    return {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= config.percent * len(left | right)
    }


def make_near_duplicates(families: int, members: int) -> list[str]:
    """Generate groups of texts, each a small edit of an earlier one, so similarities straddle any threshold."""
    rng, texts = random.Random(3), []
    for family in range(families):
        variants = [
            random_words(rng.randint(8, 120), family)
            + random_words(12, "passage in all families")
        ]
        for member in range(members):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 3)] = random_words(
                rng.randint(0, 3), f"{family} {member}"
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(WEIGHTED_LISTS, st.floats(0.01, 1), st.integers(0, 15))
def test_index_search_matches_brute_force_counts(
    weighted_lists, threshold_ratio, excluded_id
):
    postings, weights = zip(*weighted_lists)
    totals = sum(
        (
            Counter(dict.fromkeys(record_ids, weight))
            for record_ids, weight in weighted_lists
        ),
        Counter(),
    )
    threshold = max(1, round(threshold_ratio * max(totals.values())))
    min_overlap = threshold + np.arange(16) % 2
    index = InvertedIndex(
        np.repeat(np.arange(len(postings)), list(map(len, postings))),
        np.concatenate(postings),
    )

    merged = merge_skip(postings, weights, threshold)
    matches = index.search(
        np.arange(len(postings)),
        np.array(weights),
        np.arange(16) != excluded_id,
        min_overlap,
    )

    assert dict(merged) == {
        record_id: total for record_id, total in totals.items() if total >= threshold
    }
    assert dict(zip(*matches)) == {
        n: total
        for n, total in totals.items()
        if total >= min_overlap[n] and n != excluded_id
    }


def test_clusters_match_brute_force_when_cells_are_split_into_blocks(spark):
    long_words = random_words(30_000, "long")
    boundary_words = random_words(14, "edge")
    texts = [
        *make_near_duplicates(families=8, members=30),
        *(
            None,
            "",
            " \t\n",
            "Two WORDS",
            "two\vwords",
            "two words more",
            "É",
            "é",
            "a\xa0b",
        ),
        *(
            " ".join(words)
            for words in (
                long_words,
                long_words[:-2000] + random_words(500),
                long_words[:20_000],
            )
        ),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:12], boundary_words[3:])
        ),
    ]
    edges = brute_force_similar_pairs(texts, Similarity())
    assert 0.8 in edges.values()
    components = brute_force.connected_components(list(edges))
    degrees = Counter(node for edge in edges for node in edge)
    docs_df = documents(
        spark, enumerate(texts), clashing="digest set cell component_id n_shingles"
    )

    result_df = cluster_similar_documents(docs_df, block_size=6, count_links=True)

    assert row_multiset(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == {
        (n, len(shingles(text, 5)), min(components.get(n, [n])), degrees[n]): 1
        for n, text in enumerate(texts)
    }


def test_preserves_edges_between_distant_blocks_of_skewed_cell(spark):
    """The shared passage alone is below the threshold. One chain and many pairs overlap just enough to match."""
    passage = random_words(15, "passage")
    config = Similarity(width=1)
    suffixes = [[f"chain{n}", f"chain{n + 1}"] for n in range(30)]
    suffixes += [[f"pair{n // 2}", f"own{n}"] for n in range(30)]
    # Extra texts make the linking words more frequent than the passage, so all candidates land in the passage's cell.
    link_words = [f"{kind}{n}" for kind in ("chain", "pair") for n in range(31)]
    texts = [" ".join(passage + suffix) for suffix in suffixes] + [
        " ".join([*link_words, f"x{n}"]) for n in range(70)
    ]
    components = brute_force.connected_components(
        list(brute_force_similar_pairs(texts, config))
    )
    assert len({min(component) for component in components.values()}) == 1 + 15 + 1

    result_df = cluster_similar_documents(
        documents(spark, enumerate(texts)), config, block_size=1
    )

    assert row_multiset(result_df, "doc_id", "component_id") == {
        (n, min(components[n])): 1 for n in range(len(texts))
    }


def test_returns_each_pair_once_with_custom_width_and_threshold(spark):
    config = Similarity(width=2, percent=55)
    texts = list(
        {
            frozenset(shingles(text, 2)): text for text in make_near_duplicates(5, 15)
        }.values()
    )

    result_df = find_similar_pairs(
        documents(spark, enumerate(texts)), config, block_size=5
    )

    assert row_multiset(result_df) == {
        (*pair, jaccard): 1
        for pair, jaccard in brute_force_similar_pairs(texts, config).items()
    }


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text = random_sentence(100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, text),
        (3, "shorter"),
        (4, None),
        (5, None),
    ]

    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (None, text)], clashing="n_rows")
    )

    assert row_multiset(deduplicated_df) == {
        (n, doc_text, "junk"): 1
        for n, doc_text in [(1, text), (4, None), (5, None), (None, text)]
    }


def test_empty_input_returns_no_clusters(spark):
    assert collect_by_id(cluster_similar_documents(documents(spark, []))) == {}


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
