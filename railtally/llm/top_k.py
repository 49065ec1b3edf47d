"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Vectors are sparse rows with a `vec_id`, `terms` and integer `weights`. Queries and candidates are
both hash-partitioned into blocks of bounded size. Each task builds an inverted index over one candidate
block and scores one query block against it. The top results of these tiles are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from railtally.scratch import materialize

QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 8192
POSTINGS_PER_BLOCK = 4_000_000

_LOWEST_SCORE = -(2**63)
_HIGHEST_SCORE = 2**63 - 1


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert dense `embedding` arrays to sparse rows, with floor(scale * x) as each dimension's weight.

    Vectors that are null or contain a null or non-finite value are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    entries = F.transform(
        "embedding",
        lambda x, index: F.struct(
            index.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return (
        embeddings.filter(is_finite)
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
        )
        .select(
            "vec_id",
            F.col("entries.term").alias("terms"),
            F.col("entries.weight").alias("weights"),
        )
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Every candidate except the one with the query's id is ranked, scoring 0 if it shares no terms. Ties
    go to the lower id. Duplicate ids are resolved by keeping the greatest vector. Rows with nulls or
    mismatched array lengths are dropped. Scores are clamped to the range of a long.
    """
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))
    n_blocks = {
        "query_block": _block_count(queries, queries_per_block),
        "candidate_block": _block_count(candidates, candidates_per_block),
    }

    def group_by_tile(
        vectors: DataFrame, block_col: str, replica_col: str
    ) -> GroupedData:
        df = vectors.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), n_blocks[block_col]).cast("int")
        )
        return df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_col] - 1))),
        ).groupBy(*n_blocks)

    tile_results = (
        group_by_tile(queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    has_nulls = F.exists(F.concat("terms", "weights"), lambda x: x.isNull())
    vector = F.struct(
        *(F.col(name).cast("array<long>").alias(name) for name in ("terms", "weights"))
    )
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & (F.size("terms") == F.size("weights"))
            & ~has_nulls
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .select("vec_id", "vector.*")
    )


def _block_count(vectors: DataFrame, rows_per_block: int) -> int:
    n_rows, n_postings = vectors.agg(F.count("*"), F.sum(F.size("terms"))).first()
    return math.ceil(
        max(1, n_rows / rows_per_block, (n_postings or 0) / POSTINGS_PER_BLOCK)
    )


def _build_inverted_index(
    candidates: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms, weights = (
        pc.list_flatten(candidates[name]).to_numpy() for name in ("terms", "weights")
    )
    row_indices = np.repeat(
        np.arange(len(candidates)), pc.list_value_length(candidates["terms"]).to_numpy()
    )
    term_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    postings = zip(
        np.split(row_indices[term_order], starts[1:]),
        np.split(weights[term_order], starts[1:]),
    )
    return dict(zip(unique_terms.tolist(), postings))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    max_abs_weight = max(
        (max(int(w.max()), -int(w.min())) for _, w in postings.values()), default=0
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        *(queries[name].to_numpy() for name in ("vec_id", "terms", "weights"))
    ):
        could_overflow = (
            max_abs_weight * sum(map(abs, weights.tolist())) > _HIGHEST_SCORE
        )
        scores = np.zeros(len(candidate_ids), object if could_overflow else np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term in postings:
                row_indices, candidate_weights = postings[term]
                np.add.at(
                    scores,
                    row_indices,
                    weight * candidate_weights.astype(scores.dtype, copy=False),
                )
        if could_overflow:
            scores = scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE).astype(np.int64)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[candidate_ids[top_indices] != query_id]
        results.append(
            np.broadcast_arrays(
                query_id, candidate_ids[top_indices], scores[top_indices]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.append(
        above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]
    )
