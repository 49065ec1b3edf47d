"""License detection using an ordered list of regex rules.

Text is normalized to lowercase words, so punctuation, comment markers and line breaks are
ignored. Keywords act as a prefilter: a rule's pattern runs only on texts that contain one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.license_rules import RULES, LicenseRule
from railtally.llm.text import NORMALIZATION_TABLE, map_text, share

_WORD_RE = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_DETECTION_SCHEMA = (
    "struct<label string, rule int, priority int, first_word long, end_word long,"
    " start long, end long, is_suppressed boolean>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add `n_words` and `detections` to every row, including duplicates. Null text has no words or detections.

    Each detection has a `label`, the `rule` index and `priority`, and an end-exclusive span in both
    words (`first_word`, `end_word`) and code points (`start`, `end`). `is_suppressed` is true if an
    unsuppressed detection overlaps it with higher priority, or contains it with equal priority.
    Ties on span and priority go to the earlier rule.
    """
    get_scanner = share(docs.sparkSession, LicenseScanner(rules))
    result_schema = f"struct<n_words long, detections array<{_DETECTION_SCHEMA}>>"
    scan_col = map_text(lambda text: get_scanner().scan(text), "text", result_schema)
    scanned = docs.select(F.struct("*").alias("row"), scan_col.alias("scan"))
    row = F.col("row").withField("n_words", F.col("scan.n_words"))
    return scanned.select(
        row.withField("detections", F.col("scan.detections")).alias("row")
    ).select("row.*")


class _Match(NamedTuple):
    first: int
    end: int
    rule: int
    priority: int


class LicenseScanner:
    """Matches text against compiled license rules, indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rule_index)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its detections, sorted by position."""
        words = text.translate(NORMALIZATION_TABLE).split()
        matches = sorted(self._matches(words))
        if not matches:
            return len(words), []
        unsuppressed = _get_unsuppressed_matches(matches)
        word_spans = [word.span() for word in _WORD_RE.finditer(text.decode())]

        def build_detection(match: _Match) -> tuple:
            first_word, end_word, rule_index, priority = match
            start = word_spans[first_word][0]
            end = word_spans[end_word - 1][1]
            return (
                self._rules[rule_index].label,
                rule_index,
                priority,
                first_word,
                end_word,
                start,
                end,
                match not in unsuppressed,
            )

        return len(words), list(map(build_detection, matches))

    def _matches(self, words: list[bytes]) -> Iterator[_Match]:
        candidate_rules = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._gated[keyword]
        }
        normalized = b" %s " % b" ".join(words) if candidate_rules else b""
        for rule_index in candidate_rules:
            first_word = prev_start = 0
            for match in self._patterns[rule_index].finditer(normalized):
                first_word = first_word + normalized.count(
                    b" ", prev_start, match.start()
                )
                prev_start = match.start()
                yield _Match(
                    first_word,
                    first_word + match[0].count(b" "),
                    rule_index,
                    self._rules[rule_index].priority,
                )


def _get_unsuppressed_matches(matches: list[_Match]) -> set[_Match]:
    """Return the unsuppressed matches. Each match is compared only with accepted matches that overlap it."""
    unsuppressed = set()
    matches_by_word = defaultdict(list)
    for match in sorted(matches, key=lambda m: (-m.priority, m.first - m.end, m.rule)):
        word_indices = range(match.first, match.end)
        if not any(
            other.priority > match.priority
            or (other.first <= match.first and match.end <= other.end)
            for word_index in word_indices
            for other in matches_by_word[word_index]
        ):
            unsuppressed.add(match)
            for word_index in word_indices:
                matches_by_word[word_index].append(match)
    return unsuppressed
