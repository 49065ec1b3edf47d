"""Removing text that the corpus already has, by hashing lines or paragraphs.

Each unit is normalised and hashed, digests are grouped over the whole corpus, and every occurrence
but the earliest is cut out. A passage that was pasted into the middle of a line changes that
line's digest, and would be missed. So runs of words can be units too. They are chosen by
winnowing (Schleimer, Wilkerson and Aiken, 2003), which picks the same ones in every copy. A second
pass compares the runs that winnowing skipped around the ends of each cut, to find the true ends.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from railtally.llm.text import (
    WORD_PATTERN,
    map_text,
    sanitize_text,
    hash_windows,
    hash_words,
)
from railtally.operators.joins import broadcast_if_small
from railtally.scratch import ScratchSpace, materialize

LINE_SEPARATOR = rb"\n"
PARAGRAPH_SEPARATOR = rb"\n\s*\n"

_MAX_RANK = 2**63 - 1
_WORD_RE = re.compile(WORD_PATTERN)
_TEXT_KEY = ["rank", "text_hash"]
_UNITS_SCHEMA = "array<struct<first int, end int, digest binary, again boolean>>"


@dataclass(frozen=True)
class TextDedupConfig:
    """What is compared: the stretches between `breaks` that have at least `min_words` words.

    With `passage_words`, every repeated passage of that many words is found whole, wherever it starts
    and ends. Its units are runs of two thirds that length, so some repeats as short as a run go
    too. Units are equal if they differ only in case, Unicode composition and white space.
    """

    breaks: bytes = LINE_SEPARATOR
    min_words: int = 1
    passage_words: int | None = None

    @property
    def run_words(self) -> int:
        return -(-2 * self.passage_words // 3)

    @property
    def reach(self) -> int:
        """The most words by which a passage can go on beyond its outermost chosen run."""
        return self.passage_words - self.run_words

    def of(self, text: bytes) -> list[tuple[int, int, bytes, bool]]:
        """Each unit's first and exclusive last word, its digest, and whether the text had it before."""
        words, bounds = self._words(text)
        spans = {
            (first, end)
            for first, end in bounds
            if end - first >= max(1, self.min_words)
        }
        return _hash_spans(words, spans.union(self._runs(words)))

    def around(
        self, text: bytes, firsts: list[int]
    ) -> list[tuple[int, int, bytes, bool]]:
        """Like `of`, for all runs within `reach` of those that start at these words."""
        words, _ = self._words(text)
        width, reach = self.run_words, self.reach
        near = {
            start
            for first in firsts
            for start in range(first - reach, first + reach + 1)
        }
        return _hash_spans(
            words,
            {
                (start, start + width)
                for start in near
                if 0 <= start <= len(words) - width
            },
        )

    def _words(self, text: bytes) -> tuple[np.ndarray, Iterable[tuple[int, int]]]:
        """The hashes of the normalised words, and the bounds of the stretches among them."""
        normalised = unicodedata.normalize("NFC", text.decode()).lower().encode()
        stretches = [stretch.split() for stretch in re.split(self.breaks, normalised)]
        return hash_words(list(chain.from_iterable(stretches))), pairwise(
            accumulate(map(len, stretches), initial=0)
        )

    def _runs(self, words: np.ndarray) -> Iterable[tuple[int, int]]:
        """Of the runs within each possible passage, the one with the lowest hash."""
        if not self.passage_words or len(words) < self.passage_words:
            return ()
        width = self.run_words
        lowest = sliding_window_view(hash_windows(words, width), self.reach + 1).argmin(
            axis=1
        )
        return (
            (first, first + width)
            for first in set((lowest + np.arange(len(lowest))).tolist())
        )


def remove_repeated_text(
    docs: DataFrame, units: TextDedupConfig = TextDedupConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Every row with the repeated units cut from its `text`, and the spans that were `removed`.

    A span has a `start` and an exclusive `end`, in code points of the original text, and includes
    the white space on one side. A unit stays where it first stands in the row of lowest `rank`, an
    integer column in which null comes last. Rows of equal rank, such as repeated rows, take nothing
    from each other. A text that loses nothing, null included, stays as it is.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(rank).cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64("text").alias("text_hash"),
    )
    with ScratchSpace() as scratch:
        occurrences = _extract_occurrences(
            rows, map_text(units.of, "row.text", _UNITS_SCHEMA), scratch
        )
        repeated = _find_duplicate_occurrences(occurrences, scratch)
        if units.passage_words:
            repeated = scratch.table(repeated)
            repeated = repeated.union(
                _find_duplicate_occurrences(
                    _find_boundary_runs(rows, repeated, units, scratch), scratch
                )
            )
        cuts = materialize(
            repeated.where("is_later")
            .groupBy(_TEXT_KEY)
            .agg(F.collect_set(F.array("first", "end")).alias("cuts"))
        )

    text = F.coalesce("cut.text", "row.text")
    return (
        rows.join(cuts, _TEXT_KEY, "left")
        .select("row", _apply_cuts(F.col("row.text"), F.col("cuts")).alias("cut"))
        .select(
            F.col("row")
            .withField("text", text)
            .withField("removed", F.col("cut.removed"))
            .alias("row")
        )
        .select("row.*")
    )


def _hash_spans(
    words: np.ndarray, spans: set[tuple[int, int]]
) -> list[tuple[int, int, bytes, bool]]:
    units, seen, hashes = [], set(), words.data
    for first, end in sorted(spans):
        digest = xxhash.xxh3_128_digest(hashes[first:end])
        units.append((first, end, digest, digest in seen))
        seen.add(digest)
    return units


def _extract_occurrences(
    rows: DataFrame, units: Column, scratch: ScratchSpace
) -> DataFrame:
    return scratch.table(rows.select(*_TEXT_KEY, units.alias("units"))).select(
        *_TEXT_KEY, F.inline("units")
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """All occurrences of the units that have several, and whether each `is_later` than one that stays."""
    repeated = scratch.table(
        occurrences.groupBy("digest")
        .agg(F.min("rank").alias("earliest"), F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    is_later = F.col("again") | (F.col("rank") > F.col("earliest"))
    return occurrences.join(repeated, "digest").select(
        *_TEXT_KEY, "first", "end", "digest", is_later.alias("is_later")
    )


def _find_boundary_runs(
    rows: DataFrame, repeated: DataFrame, units: TextDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """The runs around every occurrence, kept or not, of each run that lies within reach of the end of a cut.

    Around the other repeated runs, all words that could go are cut already.
    """
    first, end = F.col("first"), F.col("end")
    is_run = end - first == units.run_words
    in_order = Window.partitionBy(*_TEXT_KEY).orderBy(first, end)
    whole_cut = Window.partitionBy(*_TEXT_KEY, "cut")
    cut_so_far = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    outermost = scratch.table(
        repeated.where("is_later")
        .distinct()
        .withColumn("follows_gap", first > cut_so_far)
        .withColumn("cut", F.count_if("follows_gap").over(in_order))
        .withColumn(
            "depth",
            F.least(
                first - F.min(first).over(whole_cut), F.max(end).over(whole_cut) - end
            ),
        )
        .where(is_run & (F.col("depth") < units.reach))
        .select("digest")
        .distinct()
    )
    places = scratch.table(
        repeated.join(broadcast_if_small(outermost), "digest")
        .groupBy(_TEXT_KEY)
        .agg(F.collect_set(first).alias("firsts"))
    )
    result = DataType.fromDDL(_UNITS_SCHEMA)
    arrow_type = to_arrow_type(result)

    def around(texts: pa.Array, firsts: pa.Array) -> pa.Array:
        found = [
            pa.array([units.around(one.as_py(), own.as_py())], arrow_type)
            for one, own in zip(texts, firsts)
        ]
        return pa.chunked_array(found, arrow_type).combine_chunks()

    concerned = rows.join(
        broadcast_if_small(places.select(_TEXT_KEY)), _TEXT_KEY, "left_semi"
    ).join(places, _TEXT_KEY)
    runs = F.arrow_udf(around, result)(
        sanitize_text("row.text").cast("binary"), "firsts"
    )
    return _extract_occurrences(concerned, runs, scratch)


def _apply_cuts(text: Column, cuts: Column) -> Column:
    """The rest of a text and its removed spans. Only texts with cuts go to Python; the rest is null."""
    result = DataType.fromDDL(
        "struct<text string, removed array<struct<start long, end long>>>"
    )
    arrow_type = to_arrow_type(result)

    def cut_out(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = zip(texts, ranges)
        cut = [
            (
                _remove_word_ranges(one.as_py(), own.as_py())
                if own.is_valid
                else (None, [])
            )
            for one, own in rows
        ]
        return pa.array(cut, arrow_type)

    return F.arrow_udf(cut_out, result).asNondeterministic()(
        F.when(cuts.isNotNull(), sanitize_text(text)), cuts
    )


def _remove_word_ranges(
    text: str, cuts: list[list[int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Cut ranges of words from a text. Of the gaps on both sides, the one with more line breaks stays."""
    words = [word.span() for word in _WORD_RE.finditer(text)]
    is_cut = np.zeros(len(words), bool)
    for first, end in cuts:
        is_cut[first:end] = True

    removed = []
    for first, end in (
        np.flatnonzero(np.diff(is_cut, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        start, stop = words[first][0], words[end - 1][1]
        before = words[first - 1][1] if first else 0
        after = words[end][0] if end < len(words) else len(text)
        if not first or end == len(words):
            removed.append((before, after))
        elif text.count("\n", before, start) >= text.count("\n", stop, after):
            removed.append((start, after))
        else:
            removed.append((before, stop))
    edges = [0, *chain.from_iterable(removed), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])),
        removed,
    )
