"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, records

DOCS_SCHEMA = "doc_id long, text string"


def random_words(num_words: int, seed: object = 0) -> list[str]:
    """Generate synthetic words varied enough that longer n-grams do not repeat by chance."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "vé", "wo", "rü", "pi"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_sentence(num_words: int, seed: object = 0) -> str:
    return " ".join(random_words(num_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with a dummy column per name in `clashing`, to test name collisions."""
    return with_dummy_columns(create_df(spark, rows, DOCS_SCHEMA), clashing)


def with_dummy_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.select("*", *(F.lit("junk").alias(name) for name in column_names.split()))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[object, dict]:
    return {row[key]: row for row in records(df)}
