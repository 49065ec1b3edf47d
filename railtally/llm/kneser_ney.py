"""Interpolated Kneser-Ney byte-level word models that share one backoff distribution.

An n-gram is up to eight bytes of one word, packed into a 64-bit integer with the predicted byte
least significant. Words are left-padded with zero bytes and terminated by a space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.operators.joins import broadcast_if_small
from railtally.scratch import ScratchSpace

NGRAM_ORDER = 8
DISCOUNT = 0.75

# Scoring batch size. Bounds memory, since each byte needs several values per model.
WORDS_PER_STEP = 20_000

# Mask n selects the last n bytes of an n-gram.
_SUFFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(NGRAM_ORDER + 1)], np.uint64)


def extract_ngrams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-grams, one per byte and end-of-word marker, and the n-gram count per word."""
    counts = np.fromiter(map(len, words), np.int64, len(words)) + 1
    total = int(counts.sum())
    windows = np.ndarray(
        total, ">u8", bytes(NGRAM_ORDER - 1) + b" ".join(words) + b" ", strides=(1,)
    )
    prefix_lengths = np.arange(1, total + 1) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    return windows & _SUFFIX_MASKS[np.minimum(prefix_lengths, NGRAM_ORDER)], counts


def ngram_context(ngram_col: str) -> Column:
    """Zero an n-gram's last byte. Words never contain a zero byte, so it can represent any unseen byte."""
    return F.col(ngram_col).bitwiseAND(-256)


def compute_log_ratios(
    ngrams: DataFrame,
    contexts: DataFrame,
    pairs: dict[str, tuple[str, str]],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the log probability ratio (second model over first) for each named pair of count columns.

    This is the Spark equivalent of fitting `KneserNey` on all distinct `ngrams`. The result has one
    row per `gram` observed in one of the materialized `contexts`. Each context also gets a fallback
    row that covers all unseen bytes, for which the shared backoff probability cancels out.
    """
    count_cols = [name for pair in pairs.values() for name in pair]
    targets = ngrams.withColumn("context", ngram_context("gram")).join(
        broadcast_if_small(contexts), "context", "left_semi"
    )
    targets = scratch.table(targets.select("gram", "context", *count_cols))
    highest_order = targets.join(
        _compute_backoff_probabilities(ngrams, targets, scratch), "gram"
    ).select(
        "gram",
        "context",
        "lower",
        *(_discounted_probability(name, "context").alias(name) for name in count_cols),
    )

    def log_ratio_cols(prob_fn: Callable[[Column], Column]) -> list[Column]:
        return [
            F.log(prob_fn(F.col(second)) / prob_fn(F.col(first))).alias(name)
            for name, (first, second) in pairs.items()
        ]

    observed = highest_order.select(
        "gram", *log_ratio_cols(lambda step: _interpolate(F.col("lower"), step))
    )
    return observed.union(
        highest_order.select(
            "context", *log_ratio_cols(lambda step: step.left_over)
        ).distinct()
    )


def _compute_backoff_probabilities(
    ngrams: DataFrame, targets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the backoff probability (`lower`) for the `targets` subset, estimated from all `ngrams`."""
    masks = _SUFFIX_MASKS.view(np.int64).tolist()

    def explode_suffixes(df: DataFrame) -> DataFrame:
        suffixes = [F.col("gram").bitwiseAND(mask) for mask in masks]
        orders = [
            F.struct(
                F.lit(n).alias("order"),
                suffixes[n].alias("gram"),
                suffixes[n + 1].alias("longer"),
            )
            for n in range(1, NGRAM_ORDER)
        ]
        exploded = df.select(F.col("gram").alias("whole"), F.inline(F.array(*orders)))
        return exploded.withColumn("context", ngram_context("gram"))

    contexts = broadcast_if_small(
        scratch.table(explode_suffixes(targets).select("order", "context").distinct())
    )
    steps = scratch.table(
        explode_suffixes(ngrams)
        .join(contexts, ["order", "context"], "left_semi")
        .groupBy("order", "context", "gram")
        .agg(F.count_distinct("longer").alias("continuations"))
        .select(
            "order",
            "gram",
            _discounted_probability("continuations", "order", "context").alias("step"),
        )
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("order", "step")))["step"]
    return (
        explode_suffixes(targets)
        .join(broadcast_if_small(steps), ["order", "gram"])
        .groupBy(F.col("whole").alias("gram"))
        .agg(F.aggregate(sorted_steps, F.lit(1 / 256), _interpolate).alias("lower"))
    )


def _discounted_probability(count_col: str, *context_cols: str) -> Column:
    """Return the discounted probability (`chance`) and backoff weight (`left_over`). A context has at most 256 rows."""
    ordered_window = Window.partitionBy(*context_cols).orderBy("gram")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    discounted = F.greatest(F.col(count_col) - DISCOUNT, F.lit(0.0))
    total = F.greatest(F.sum(count_col).over(full_window), F.lit(DISCOUNT))
    return F.struct(
        (discounted / total).alias("chance"),
        (1 - F.sum(discounted).over(full_window) / total).alias("left_over"),
    )


def _interpolate(lower: Column, step: Column) -> Column:
    return step.chance + step.left_over * lower


class LogRatioTable:
    """In-memory lookup table of `compute_log_ratios` output. Misses (index -1) map to a trailing row of zeros."""

    def __init__(self, ratios: DataFrame) -> None:
        ngrams, *columns = (
            column.to_numpy() for column in ratios.toArrow().sort_by("gram").columns
        )
        self._grams = ngrams
        self._ratios = np.pad(np.column_stack(columns), ((0, 1), (0, 0)))

    def of_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood ratio per model pair, and its n-gram count."""
        ratios, lengths = [], []
        for start in range(0, max(1, len(words)), WORDS_PER_STEP):
            ngrams, counts = extract_ngrams(words[start : start + WORDS_PER_STEP])
            codes, unique_ngrams = pd.factorize(ngrams.view(np.int64), sort=True)
            exact_indices = _lookup_indices(self._grams, unique_ngrams)
            indices = np.where(
                exact_indices >= 0,
                exact_indices,
                _lookup_indices(self._grams, unique_ngrams & -256),
            )
            ratios.append(
                np.add.reduceat(
                    self._ratios[indices[codes]], np.cumsum(counts) - counts
                )
            )
            lengths.append(counts)
        return np.concatenate(ratios), np.concatenate(lengths)


class KneserNey:
    """One Kneser-Ney model per column of `counts`, whose rows correspond to the distinct `ngrams`.

    The models differ only in their highest order. The discounted probability mass goes to shared
    lower orders, which use continuation counts (the number of distinct bytes preceding an n-gram).
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        sort_indices = np.argsort(ngrams)
        self._orders = {
            NGRAM_ORDER: _OrderProbabilities(ngrams[sort_indices], counts[sort_indices])
        }
        for order in range(NGRAM_ORDER - 1, 0, -1):
            ngrams, continuations = np.unique(
                ngrams & _SUFFIX_MASKS[order], return_counts=True
            )
            self._orders[order] = _OrderProbabilities(ngrams, continuations[:, None])

    def probabilities(self, ngrams: np.ndarray, order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, under each model."""
        if order == 0:
            return np.full((len(ngrams), 1), 1 / 256)
        codes, unique_ngrams = pd.factorize(ngrams & _SUFFIX_MASKS[order], sort=True)
        return self._orders[order].interpolate(
            unique_ngrams, self.probabilities(unique_ngrams, order - 1)
        )[codes]

    def log_likelihoods(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per model, and its n-gram count."""
        likelihoods, lengths = [], []
        for start in range(0, max(1, len(words)), WORDS_PER_STEP):
            ngrams, counts = extract_ngrams(words[start : start + WORDS_PER_STEP])
            likelihoods.append(
                np.add.reduceat(
                    np.log(self.probabilities(ngrams)), np.cumsum(counts) - counts
                )
            )
            lengths.append(counts)
        return np.concatenate(likelihoods), np.concatenate(lengths)


class _OrderProbabilities:
    """Discounted probabilities and per-context backoff weights for one n-gram order.

    Both tables follow the ascending order of `ngrams`, so they need no index. Each ends in a
    sentinel row for unseen keys, which a lookup miss (index -1) selects.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(8), return_inverse=True
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(context_indices, column, len(contexts) + 1)
                    for column in values.T
                ]
            )

        probs = (
            np.maximum(counts - DISCOUNT, 0)
            / np.maximum(sum_by_context(counts), DISCOUNT)[context_indices]
        )
        self._grams, self._contexts = ngrams, contexts
        self._chances = np.pad(probs, ((0, 1), (0, 0))).astype(np.float32)
        self._left_over = (1 - sum_by_context(probs)).astype(np.float32)

    def interpolate(self, ngrams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        backoff_weights = self._left_over[
            _lookup_indices(self._contexts, ngrams >> np.uint64(8))
        ]
        return (
            self._chances[_lookup_indices(self._grams, ngrams)]
            + backoff_weights * lower
        )


def _lookup_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(sorted_keys.take(indices, mode="clip") == queries, indices, -1)
