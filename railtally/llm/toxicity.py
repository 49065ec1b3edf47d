"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

A text's *margin* is its log-likelihood ratio under the two models, normalized by length. The models
use byte-level n-grams, so an abusive stem is recognised in word forms that were never labelled.
Most n-grams differ between the classes only by chance or by language, and that noise would dominate
the few discriminative ones. An n-gram therefore gets class-specific counts only if the labels show
it is much more frequent in toxic text. Otherwise both models use the pooled count, as they do for
all lower orders.

As a result, the models agree on every context with no discriminative n-gram, and such contexts add
exactly zero to a margin. Spark fits both models on all n-grams and stores only their differences.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.kneser_ney import (
    LogRatioTable,
    ngram_context,
    compute_log_ratios,
    extract_ngrams,
)
from railtally.llm.text import (
    NORMALIZATION_TABLE,
    map_text,
    map_text_batches,
    share,
    sanitize_text,
)
from railtally.operators.joins import broadcast_if_small
from railtally.scratch import ScratchSpace, materialize

REJECT_THRESHOLD = 0.7
MAX_NGRAMS = 400_000
MIN_EVIDENCE = 15.0
MIN_RATIO = 5.0
NUM_FOLDS = 3

# Margins beyond this many nats per byte are compressed so that a single outlier cannot distort the fit.
_MARGIN_UNIT = 0.001
_BINS_PER_UNIT = 100

# N-gram count columns: one non-toxic and one toxic count per fold.
_COUNT_COLUMNS = [f"tally_{n}" for n in range(2 * NUM_FOLDS)]

# Cross-validation model pairs, each trained with one fold's labels held out.
_FOLD_MODELS = [f"without_{n}" for n in range(NUM_FOLDS)]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic to non-toxic log ratios, plus the logistic calibration that maps a margin to a score."""

    ratios: LogRatioTable | DataFrame
    slope: float
    intercept: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's toxicity probability (0 if it has no words). DataFrame ratios trigger a Spark job."""
        if isinstance(self.ratios, DataFrame):
            docs = self.ratios.sparkSession.createDataFrame(
                enumerate(map(bytes.decode, texts)), "n long, text string"
            )
            return np.array(
                [
                    score
                    for _, score in sorted(
                        score_toxicity(docs, self).drop("text").collect()
                    )
                ]
            )
        log_odds = (
            self.slope * _compute_margins(self.ratios, texts)[:, 0] + self.intercept
        )
        return np.nan_to_num(_sigmoid(log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_grams: int = MAX_NGRAMS,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit a model on all n-grams of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    An n-gram gets class-specific counts if it is at least `MIN_RATIO` times as frequent in toxic text
    and its G statistic is at least `min_evidence`. Scores are calibrated on out-of-fold margins,
    computed for each example from the labels of the other folds.

    `max_grams` does not affect scores. Log-ratio tables with at most that many n-grams are broadcast;
    larger ones stay materialized until the application ends and are applied with a join.

    Identical texts are deduplicated and treated as toxic if any copy is labelled toxic. Null ids and
    labels are ignored. With no toxic examples, all scores are low.
    """
    with ScratchSpace() as scratch:
        deduped_labels = broadcast_if_small(
            scratch.table(_deduplicate_examples(docs, labels))
        )
        examples = _with_digest(docs).join(deduped_labels, ["doc_id", "digest"])
        examples = examples.select(
            "text", "toxic", F.pmod("digest", NUM_FOLDS).cast("int").alias("fold")
        )
        ratios = scratch.table(
            _compute_class_log_ratios(
                scratch.table(_count_ngrams(examples)), min_evidence, scratch
            )
        )
        fold_ratios = ratios.select("gram", *_FOLD_MODELS)
        final_ratios = ratios.select("gram", "final")
        if ratios.count() <= max_grams:
            return ToxicityModel(
                LogRatioTable(final_ratios),
                *_calibrate(examples, LogRatioTable(fold_ratios)),
            )
        return ToxicityModel(
            materialize(final_ratios), *_calibrate(examples, fold_ratios)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the row's text. Duplicate rows are preserved."""
    margin = F.col("margins")[0]
    score = F.when(F.isnan(margin), 0.0).otherwise(
        1 / (1 + F.exp(-model.slope * margin - model.intercept))
    )
    return (
        _with_margins(docs, model.ratios)
        .select(F.col("row").withField("score", score).alias("row"))
        .select("row.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _normalize_text(text: bytes) -> bytes:
    return text.decode().lower().encode().translate(NORMALIZATION_TABLE)


def _with_margins(docs: DataFrame, ratios: LogRatioTable | DataFrame) -> DataFrame:
    """Return each input row as a `row` struct alongside the `margins` of its text."""
    row = F.struct("*").alias("row")
    if isinstance(ratios, DataFrame):
        key = F.unhex(F.sha2(sanitize_text("text"), 256)).alias("key")
        margins = _compute_margins_by_join(
            ratios, docs.select(key, "text").dropDuplicates(["key"])
        )
        nan_margins = F.array_repeat(F.lit(np.nan), len(ratios.columns) - 1)
        joined = docs.select(row, key).join(margins, "key", "left")
        return joined.select("row", F.coalesce("margins", nan_margins).alias("margins"))
    get_ratios = share(docs.sparkSession, ratios)
    margins = map_text_batches(
        lambda texts: list(_compute_margins(get_ratios(), texts)),
        "text",
        "array<double>",
    )
    return docs.select(row, margins.alias("margins"))


def _compute_margins_by_join(ratios: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute margins per text `key`, like `_compute_margins` but for a ratio table of any size.

    Texts with no words are omitted. N-grams are extracted once per distinct word.
    """
    models = ratios.columns[1:]
    word_counts = map_text(
        lambda text: list(Counter(_normalize_text(text).split()).items()),
        "text",
        "array<struct<word binary, uses long>>",
    )
    # Key on a hash so that a long word is not shuffled with each of its n-grams.
    word_key = F.unhex(F.sha2("word", 256)).alias("word_key")
    with ScratchSpace() as scratch:
        words = scratch.table(texts.select("key", word_counts.alias("words"))).select(
            "key", F.inline("words")
        )
        word_ratios = scratch.table(
            _explode_ngrams(words.select("word").distinct().select("word", word_key))
            .join(
                ratios.select("gram", F.struct(*models).alias("seen")), "gram", "left"
            )
            .withColumn("gram", ngram_context("gram"))
            .join(ratios.select("gram", F.struct(*models).alias("unseen")), "gram")
            .groupBy("word_key")
            .agg(
                *(
                    F.sum(F.coalesce("seen", "unseen")[name]).alias(name)
                    for name in models
                )
            )
        )
        totals = (
            F.coalesce(F.sum(F.col("uses") * F.col(name)), F.lit(0.0))
            for name in models
        )
        return materialize(
            words.select(
                "key",
                "uses",
                word_key,
                (F.col("uses") * (F.length("word") + 1)).alias("length"),
            )
            .join(word_ratios, "word_key", "left")
            .groupBy("key")
            .agg(
                F.array(
                    *(
                        F.asinh(total / F.sum("length") / _MARGIN_UNIT)
                        for total in totals
                    )
                ).alias("margins")
            )
        )


def _compute_margins(ratios: LogRatioTable, texts: list[bytes]) -> np.ndarray:
    """Return each text's asinh-scaled margin under each model pair, or NaN for a text with no words."""
    tokens = pc.ascii_split_whitespace(
        pa.array(map(_normalize_text, texts), pa.large_string())
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_indices = words.indices.to_numpy()

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[word_indices], len(texts))

    word_ratios, word_lengths = ratios.of_words(words.dictionary.to_pylist())
    totals = np.column_stack(
        [sum_per_text(pair_ratios) for pair_ratios in word_ratios.T]
    )
    text_lengths = sum_per_text(word_lengths)[:, None]
    return np.arcsinh(
        totals / np.where(text_lengths > 0, text_lengths, np.nan) / _MARGIN_UNIT
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    return (
        _with_digest(docs)
        .join(labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _explode_ngrams(words: DataFrame) -> DataFrame:
    """Explode `word` into one row per n-gram, in a `gram` column."""

    def extract_batch_ngrams(batch: list[bytes]) -> pa.Array:
        ngrams, counts = extract_ngrams(batch)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), ngrams.view(np.int64)
        )

    df = words.withColumn(
        "grams",
        map_text_batches(
            extract_batch_ngrams, F.col("word").cast("string"), "array<long>"
        ),
    )
    return df.withColumn("gram", F.explode("grams")).drop("word", "grams")


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count each `gram` by fold and class.

    Words are deduplicated within a text, and n-grams are extracted once per distinct word in the corpus.
    """
    words = map_text(
        lambda text: list(set(_normalize_text(text).split())), "text", "array<binary>"
    )
    word_counts = (
        examples.select(
            (2 * F.col("fold") + F.col("toxic")).alias("tally"), words.alias("words")
        )
        .select("tally", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("tally") == i).alias(name)
                for i, name in enumerate(_COUNT_COLUMNS)
            )
        )
    )
    return (
        _explode_ngrams(word_counts)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _compute_class_log_ratios(
    ngrams: DataFrame, min_evidence: float, scratch: ScratchSpace
) -> DataFrame:
    """Compute toxic to non-toxic log ratios for the `final` model pair and each cross-validation pair."""
    totals = ngrams.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).first()
    train_cols = {
        model: _COUNT_COLUMNS[: 2 * i] + _COUNT_COLUMNS[2 * i + 2 :]
        for i, model in enumerate(_FOLD_MODELS)
    }
    model_pairs = {}
    counts = {}
    any_selected = F.lit(False)
    for model, count_cols in (train_cols | {"final": _COUNT_COLUMNS}).items():
        class_cols = count_cols[0::2], count_cols[1::2]
        sizes = [sum(totals[name] or 0 for name in cols) for cols in class_cols]
        is_selected, lifts = _evaluate_evidence(
            [sum(map(F.col, cols)) for cols in class_cols], sizes, min_evidence
        )
        model_pairs[model] = f"{model}_ordinary", f"{model}_toxic"
        for name, lift in zip(model_pairs[model], lifts):
            counts[name] = sum(map(F.col, _COUNT_COLUMNS)) * F.when(
                is_selected, lift
            ).otherwise(1.0)
        any_selected |= is_selected
    contexts = scratch.table(
        ngrams.filter(any_selected)
        .select(ngram_context("gram").alias("context"))
        .distinct()
    )
    return compute_log_ratios(
        ngrams.withColumns(counts), contexts, model_pairs, scratch
    )


def _evaluate_evidence(
    observed: list[Column], sizes: list[int], min_evidence: float
) -> tuple[Column, list[Column]]:
    """Return whether the `observed` counts are discriminative given the class `sizes`, and each class's lift."""
    priors = [(size + 1) / (sum(sizes) + 2) for size in sizes]
    expected = [sum(observed) * prior for prior in priors]
    g_stat = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0.0)
        for obs, exp in zip(observed, expected)
    )
    lifts = [
        (obs + prior) / (exp + prior)
        for obs, exp, prior in zip(observed, expected, priors)
    ]
    return (g_stat >= min_evidence) & (lifts[1] >= MIN_RATIO * lifts[0]), lifts


def _calibrate(
    examples: DataFrame, fold_ratios: LogRatioTable | DataFrame
) -> tuple[float, float]:
    """Fit a logistic regression on a histogram of out-of-fold margins and return its slope and intercept."""
    histogram = (
        _with_margins(examples, fold_ratios)
        .select("row.toxic", F.col("margins")[F.col("row.fold")].alias("margin"))
        .filter(~F.isnan("margin"))
        .groupBy(F.round(F.col("margin") * _BINS_PER_UNIT) / _BINS_PER_UNIT)
        .agg(F.sum("toxic"), F.count("*"))
        .collect()
    )
    margin, toxic, total = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([margin, np.ones_like(margin)])
    # Weak L2 regularization towards a low-toxicity prior keeps the fit finite when the classes are separable.
    prior_coefs = np.array([0.0, -2.0])
    reg_param = 0.1
    coefs = prior_coefs
    for _ in range(50):
        prob = _sigmoid(features @ coefs)
        gradient = features.T @ (toxic - total * prob) - reg_param * (
            coefs - prior_coefs
        )
        step = np.linalg.solve(
            features.T * (total * prob * (1 - prob)) @ features + reg_param * np.eye(2),
            gradient,
        )
        coefs = coefs + step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))
