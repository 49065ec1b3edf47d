"""Predefined queries over a corpus directory containing `documents`, `labels` and `embeddings` Parquet tables.

Each query applies one operator to a full table. Where all or part of the result can be expressed in SQL,
a DuckDB `.sql` file with the same name sits next to this module, and the tests compare the two results.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import license_rules, secret_scan
from railtally.llm.jaccard_join import cluster_similar_documents
from railtally.llm.license_scan import scan_licenses
from railtally.llm.mixing import MixConfig, mix_sources
from railtally.llm.packing import pack_pieces
from railtally.llm.repeated_text import TextDedupConfig, remove_repeated_text
from railtally.llm.text import word_count
from railtally.llm.tokenizing import tokenize_into_pieces
from railtally.llm.top_k import quantize, top_k_search
from railtally.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from railtally.scratch import materialize
from railtally.session import configure

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)

TEXT_DEDUP_CONFIG = TextDedupConfig(min_words=1, passage_words=50)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return configure(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_default_mix(docs: DataFrame) -> MixConfig:
    """Build a mix that cycles the weights 1, 2, 3 over the sources, sorted by code point with null last."""
    sources = [row.source for row in docs.select("source").distinct().collect()]
    return MixConfig(
        dict(
            zip(
                sorted(sources, key=lambda name: (name is None, name)),
                cycle(SOURCE_WEIGHTS),
            )
        )
    )


def build_default_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% Jaccard similarity of five-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(sizes, build_default_mix(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the highest confidence among them as `score`.

    Matches of the three base rules are counted and keep their labels even if a more specific rule suppresses them.
    """

    def is_base_rule(detection: Column) -> Column:
        return detection["rule"] < len(license_rules.BASE_RULES)

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", is_base_rule)
    reported = F.filter(
        "detections",
        lambda detection: is_base_rule(detection) | ~detection["is_suppressed"],
    )
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(reported).alias("labels"),
        (F.coalesce(F.array_max(reported["priority"]), F.lit(0)) / 100).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of every hundredth vector, by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= REJECT_THRESHOLD).cast("int")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = build_default_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines and passages removed, along with the removed spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_text(docs, TEXT_DEDUP_CONFIG).withColumn(
        "removed_chars", removed_chars
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
