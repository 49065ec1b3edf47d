"""Test the byte n-gram models against the Kneser-Ney recursion, and the classifier on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from railtally.llm import kneser_ney, toxicity
from railtally.llm.kneser_ney import DISCOUNT, NGRAM_ORDER, KneserNey, extract_ngrams
from railtally.llm.text import share
from railtally.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import collect_by_id, documents, random_words, random_sentence
from tests.support import row_multiset, create_df, records

LABELS_SCHEMA = "doc_id long, toxic int"


def grams_of(word: bytes) -> list[bytes]:
    padded = bytes(NGRAM_ORDER - 1) + word + b" "
    return [padded[n : n + NGRAM_ORDER] for n in range(len(word) + 1)]


def reference_probability(ngram: bytes, counts: Counter) -> float:
    if not ngram:
        return 1 / 256
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def rant(seed: int) -> str:
    """Generate random text containing a few variants of the synthetic insult `grozz`."""
    words = random_words(80, seed) + [
        f"Grozz{suffix}!" for suffix in random_words(3, -seed)
    ]
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_likelihoods_match_reference_and_probabilities_sum_to_one():
    words = [word.encode() for word in random_words(60)]
    ngrams, counts = np.unique(extract_ngrams(words)[0], return_counts=True)
    model = KneserNey(ngrams, np.column_stack([counts, counts % 3 * 0.6]))
    reference_counts = Counter(ngram for word in words for ngram in grams_of(word))
    eval_words = [words[0], b"kalominesuta", b"zq"]

    likelihoods, _ = model.log_likelihoods(eval_words)

    expected = [
        sum(
            math.log(reference_probability(ngram, reference_counts))
            for ngram in grams_of(word)
        )
        for word in eval_words
    ]
    assert likelihoods[:, 0] == pytest.approx(expected, rel=1e-5)
    for context in extract_ngrams(eval_words)[0] >> np.uint64(8):
        continuations = context << np.uint64(8) | np.arange(256, dtype=np.uint64)
        assert model.probabilities(continuations).sum(axis=0) == pytest.approx(
            [1, 1], rel=1e-5
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, rant(n) if n % 5 == 0 else random_sentence(80, n)) for n in range(1, 200)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    rows += [rows[0], (300, None), (301, ""), (302, "unlabelled"), (None, "no id")]
    labels += [labels[0], (300, 1), (301, 0), (302, None), (None, 1), (999, 1)]
    return fit_toxicity(
        documents(spark, rows, clashing="toxic fold digest"),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_drops_unseen_insult_variants_and_keeps_clean_documents(spark, model):
    rows = [
        (n, rant(n) if n % 2 else random_sentence(80, n)) for n in range(1000, 1060)
    ]

    filtered_df = drop_toxic(documents(spark, rows, clashing="score row"), model)

    assert row_multiset(filtered_df) == {(*row, "junk", "junk"): 1 for row in rows[::2]}


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_toxic_suffix = " ".join([random_sentence(30_000), *map(rant, range(400))])
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, rant(7)),
        (4, rant(7)),
        (4, rant(7)),
        (5, text_with_toxic_suffix),
        (6, "🚂"),
    ]

    scores = [
        row["score"]
        for row in records(score_toxicity(documents(spark, rows, "score"), model))
    ]

    assert scores[:3] == [0, 0, 0]
    assert REJECT_THRESHOLD <= scores[3] == scores[4] == scores[5] <= 1
    assert scores[6] >= REJECT_THRESHOLD > scores[7]
    assert records(score_toxicity(documents(spark, []), model)) == []


def rare_insult_corpus(spark):
    """Build a labelled corpus in which the synthetic insult `xqzzyx` is rarer than most n-grams."""
    rows = [
        (n, random_sentence(20, n) + " xqzzyx" if n < 9 else random_sentence(400, n))
        for n in range(100)
    ]
    return (
        rows,
        documents(spark, rows),
        create_df(spark, [(n, int(n < 9)) for n, _ in rows], LABELS_SCHEMA),
    )


def test_learns_rare_insult_regardless_of_ngram_broadcast_limit(spark, monkeypatch):
    _, docs_df, labels_df = rare_insult_corpus(spark)
    texts = [
        random_sentence(20, 500) + " xqzzyx",
        random_sentence(20, 501),
        "xqzzya xqzzyx xqzzyx",
        None,
        "?!",
    ]
    eval_df = documents(
        spark, [*enumerate(texts)] * 2, clashing="key row margins score"
    )
    expected = collect_by_id(score_toxicity(eval_df, fit_toxicity(docs_df, labels_df)))
    broadcast_calls = []
    monkeypatch.setattr(
        toxicity, "share", lambda *args: broadcast_calls.append(args) or share(*args)
    )

    bounded_model = fit_toxicity(docs_df, labels_df, max_grams=5)
    actual = records(score_toxicity(eval_df, bounded_model))

    assert (
        len(actual) == 2 * len(texts)
        and expected[0]["score"] >= REJECT_THRESHOLD > expected[1]["score"]
    )
    assert all(row == pytest.approx(expected[row["doc_id"]]) for row in actual)
    assert bounded_model.scores([texts[0].encode(), b""]) == pytest.approx(
        [expected[0]["score"], 0]
    )
    assert not broadcast_calls


def test_margins_match_full_model_within_ngram_limit(spark):
    rows, docs_df, labels_df = rare_insult_corpus(spark)
    doc_ngrams = [
        extract_ngrams(list(set(text.encode().split())))[0] for _, text in rows
    ]
    ngrams, ngram_indices = np.unique(np.concatenate(doc_ngrams), return_inverse=True)
    is_toxic = np.repeat([n < 9 for n, _ in rows], list(map(len, doc_ngrams)))
    class_counts = np.column_stack(
        [np.bincount(ngram_indices, ~is_toxic), np.bincount(ngram_indices, is_toxic)]
    )
    total_counts = class_counts.sum(axis=1, keepdims=True)
    prior = (class_counts.sum(axis=0) + 1) / (class_counts.sum() + 2)
    g_statistic = 2 * (
        class_counts * np.log(np.maximum(class_counts, 1) / (total_counts * prior))
    ).sum(axis=1)
    lift = (class_counts + prior) / (total_counts * prior + prior)
    is_discriminative = (g_statistic >= toxicity.MIN_EVIDENCE) & (
        lift[:, 1] >= toxicity.MIN_RATIO * lift[:, 0]
    )
    words = [
        b"xqzzyx",
        b"xqzzyxka",
        b"xqa",
        b"zq",
        *(word.encode() for word in random_words(20)),
    ]
    likelihoods, lengths = KneserNey(
        ngrams, total_counts * np.where(is_discriminative[:, None], lift, 1)
    ).log_likelihoods(words)

    model = fit_toxicity(docs_df, labels_df, max_grams=500)

    expected_margins = np.arcsinh(
        (likelihoods[:, 1] - likelihoods[:, 0]) / lengths / toxicity._MARGIN_UNIT
    )
    scores = replace(model, slope=0.1, intercept=0.0).scores(words)
    assert 10 * np.log(scores / (1 - scores)) == pytest.approx(
        expected_margins, abs=1e-4
    )
    assert 0 < len(model.ratios._grams) <= 500 < len(ngrams)


def test_model_fitted_on_empty_data_rejects_nothing(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )

    assert 0 < empty_model.scores([rant(1).encode()])[0] < REJECT_THRESHOLD


def test_likelihoods_are_independent_of_ngram_ordering_and_batch_size(monkeypatch):
    words = [f"w{n * n}".encode() for n in range(50)]
    ngrams, counts = np.unique(extract_ngrams(words[:30])[0], return_counts=True)
    likelihoods, lengths = KneserNey(ngrams, counts[:, None]).log_likelihoods(words)
    monkeypatch.setattr(kneser_ney, "WORDS_PER_STEP", 7)

    batched_result = KneserNey(ngrams[::-1], counts[::-1, None]).log_likelihoods(words)

    assert np.allclose(batched_result[0], likelihoods) and np.array_equal(
        batched_result[1], lengths
    )
