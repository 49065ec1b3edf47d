"""Find the few wide rows that may have duplicate keys, so that the rest can skip the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter takes about 20 MB as a hash table, regardless of the row count.
BLOOM_FILTER_WORDS = 1 << 19


def split_duplicate_candidates(
    df: DataFrame, *keys: str, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and duplicate candidates. Scans `df` three times.

    Only key hashes are shuffled, and duplicate hashes are broadcast as a Bloom filter of at most
    `words` 64-bit words. Rows with the same key always end up in the same output. False positives
    increase as the filter fills, so the caller must still compare the candidates exactly.
    """
    key_hash = F.xxhash64(*keys)
    digest_col = F.col("digest")
    bloom_filter = (
        df.groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") > 1)
        .groupBy(F.pmod(digest_col, words).alias("_word"))
        .agg(F.bit_or(_bloom_bit_mask(digest_col)).alias("_marks"))
    )
    joined = df.withColumn("_digest", key_hash).join(
        F.broadcast(bloom_filter), F.pmod("_digest", words) == F.col("_word"), "left"
    )
    filter_bits = F.coalesce("_marks", F.lit(0))
    is_candidate = (
        filter_bits.bitwiseOR(_bloom_bit_mask(F.col("_digest"))) == filter_bits
    )
    return joined.filter(~is_candidate).select(df.columns), joined.filter(
        is_candidate
    ).select(df.columns)


def _bloom_bit_mask(digest: Column) -> Column:
    """Build a 64-bit mask from three bit positions taken from the high bits of the hash."""
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(digest, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
