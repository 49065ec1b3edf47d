"""Utilities for splitting and hashing words, batching text for UDFs, and broadcasting models to Python workers."""

from __future__ import annotations

import ctypes
import hashlib
import string
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Shared = TypeVar("Shared")

# Words are delimited by ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target size of the text batch a task processes at once. A single long text can exceed it.
BATCH_BYTES = 2 << 20

_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Table for `bytes.translate`: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_PUNCTUATION),
)


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to the form all operators expect: valid UTF-8, with null replaced by an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long, or 0 for null text."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def map_text_batches(
    func: Callable[[list[bytes]], Sequence], text: Column | str, result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a batch of UTF-8 encoded texts and returns one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    is_new_task = True

    def process_texts(texts: pa.Array) -> pa.Array:
        nonlocal is_new_task
        if is_new_task:
            is_new_task = False
            _release_freed_memory()
        results = [pa.array(func(batch), arrow_type) for batch in _runs(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result and run it twice.
    text_udf = F.arrow_udf(process_texts, spark_type).asNondeterministic()
    return text_udf(sanitize_text(text).cast("binary"))


def map_text(
    func: Callable[[bytes], object], text: Column | str, result_type: str
) -> Column:
    """Like `map_text_batches`, but call `func` on one text at a time."""
    return map_text_batches(
        lambda batch: [func(value) for value in batch], text, result_type
    )


def share(spark: SparkSession, value: Shared) -> Callable[[], Shared]:
    """Broadcast an object of bounded size and return a getter that tasks call for the worker-local copy."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_local_copy() -> Shared:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache.pop("pickled"))
            _release_freed_memory()
        return cache["loaded"]

    return get_local_copy


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` word hashes. Requires at least `width` hashes."""
    coefficients = np.frombuffer(
        hashlib.shake_128(b"window").digest(8 * width), "<u8"
    ) | np.uint64(1)
    return np.correlate(hashes, coefficients)


def _release_freed_memory() -> None:
    """Release unused allocator memory to the operating system.

    Workers are reused across tasks, and the Arrow, C and Python allocators cannot reuse each other's
    freed memory. Without this, a worker's footprint would grow to the sum of each job step's peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _runs(texts: pa.Array) -> Iterator[list[bytes]]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    for start, count in zip(starts, counts):
        yield texts.slice(start, count).to_pylist()
