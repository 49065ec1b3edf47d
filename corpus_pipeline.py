"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
Every stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.jaccard_join import drop_near_duplicates
from railtally.llm.mixing import mix_sources, repeat_documents
from railtally.llm.packing import pack_pieces
from railtally.llm.secret_scan import redact_secrets
from railtally.llm.text import word_count
from railtally.llm.toxicity import drop_toxic
from railtally.scratch import ScratchSpace
from railtally.session import configure


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Documents with no words are kept."""
    configure(spark)
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    configure(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` where the text changed. No documents are dropped."""
    configure(spark)
    masked = redact_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    n_chars = F.when(F.col("text") != F.col("doc.text"), F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return masked.select(doc.alias("doc")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Each appears zero to three times."""
    configure(spark)
    docs_with_size = docs.select(
        F.struct("*").alias("doc"), "doc_id", "source", word_count("text").alias("size")
    )
    return repeat_documents(
        mix_sources(docs_with_size, queries.build_default_mix(docs))
    ).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's token `ids`, `sequence_id` and `offset`."""
    configure(spark)
    return pack_pieces(queries.build_default_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    for _, stage in STAGES:
        docs = scratch.supersede(stage(spark, docs, sf_dir))
    return docs
