"""Detect and redact credentials, with all rules compiled into one deterministic finite automaton (DFA).

The DFA reads each byte once, regardless of the number of rules, and reports where a rule matched.
Two small per-rule automata then run only around those positions to find the match boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.automata import SEPARATOR, compile_automaton
from railtally.llm.text import map_text_batches, share

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a `lead` prefix pattern followed by a `value` pattern for the sensitive part.

    Matching is leftmost-longest and non-overlapping within a rule. Matches whose value is shorter
    than `min_length` bytes are then dropped.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Assignments to credential-like names, access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "", r"[0-9a-f]{24,}"),
)

# Published formats of common keys and tokens, and credentials in headers and URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        "",
        r"-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----"
        r"(\s+[A-Za-z0-9+/=]{16,})*((\s+[A-Za-z0-9+/=]+)?\s+-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", "", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule(
        "authorization", r"(?i:authorization: (bearer|basic)) ", r"[\w.~+/=-]+", 12
    ),
    SecretRule("url_password", r"://[\w.%-]+:", r"[\w.%~!$&*+=-]+@", 5),
    SecretRule("session_access", "", r"ASIA[A-Z0-9]*[0-9][A-Z0-9]*", 20),
    SecretRule("storage_key", "AccountKey=", r"[A-Za-z0-9+/=]+", 40),
    SecretRule("github", "", r"(gh[pousr]|github_pat)_\w+", 40),
    SecretRule("gitlab", "", r"glpat-[\w-]+", 26),
    SecretRule("google", "", r"AIza[\w-]+", 39),
    SecretRule("npm", "", r"npm_[A-Za-z0-9]+", 40),
    SecretRule("pypi", "", r"pypi-AgE[\w-]+", 60),
    SecretRule("slack", "", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", "", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` array to every row, including duplicates. It is empty for null or clean text.

    Each element has the rule's `kind` and the code point offsets `start`, `value_start` and `end`
    (exclusive). Elements are ordered by start, then by rule; different kinds may overlap.
    """
    get_scanner = share(docs.sparkSession, SecretScanner(rules))
    spans_schema = "array<struct<kind string, start long, end long, value_start long>>"
    return docs.withColumn(
        "secrets",
        map_text_batches(lambda texts: get_scanner().scan(texts), "text", spans_schema),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous span of secret values in `text` with `mask`. Texts without secrets are unchanged."""
    get_scanner = share(docs.sparkSession, SecretScanner(rules))

    def redact(texts: list[bytes]) -> list[str | None]:
        secrets = get_scanner().scan(texts)
        return [
            _mask_spans(text.decode(), spans, mask) if spans else None
            for text, spans in zip(texts, secrets)
        ]

    return docs.withColumn(
        "text", F.coalesce(map_text_batches(redact, "text", "string"), "text")
    )


class SecretScanner:
    """Scans texts for secrets using a compiled rule set."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._rules = rules
        self._combined = compile_automaton(patterns, search=True, shortest=True)
        self._backward = [
            compile_automaton([pattern], search=True, backward=True)
            for pattern in patterns
        ]
        self._whole = [compile_automaton([pattern]) for pattern in patterns]
        self._lead = [compile_automaton([rule.lead]) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int, int]]]:
        """Return the secrets in each text as `(kind, start, end, value_start)` tuples."""
        data = SEPARATOR.join(texts)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        ends, rule_ids = self._combined.match_ends(data)
        matches = [
            match
            for rule_id in np.unique(rule_ids).tolist()
            for match in self._matches(
                rule_id, data, ends[rule_ids == rule_id].tolist()
            )
        ]
        matches = np.array(sorted(matches), np.int64).reshape(-1, 4)
        matches_per_text = np.split(
            matches, np.searchsorted(matches[:, 0], offsets[1:-1])
        )
        return [self._spans(*args) for args in zip(matches_per_text, texts, offsets)]

    def _matches(
        self, rule_id: int, data: bytes, ends: list[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        end = 0
        for start in self._backward[rule_id].match_starts(data, ends):
            if start >= end:
                end = self._whole[rule_id].longest_match(data, start, len(data))
                value_start = self._lead[rule_id].longest_match(data, start, end - 1)
                if end - value_start >= self._rules[rule_id].min_length:
                    yield start, rule_id, end, value_start

    def _spans(
        self, matches: np.ndarray, text: bytes, offset: int
    ) -> list[tuple[str, int, int, int]]:
        """Convert one text's matches from byte offsets in the batch to code point offsets in the text."""
        if not len(matches):
            return []
        char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        char_spans = np.searchsorted(
            char_starts, matches[:, [0, 2, 3]] - offset
        ).tolist()
        return [
            (self._rules[rule_id].kind, *span)
            for rule_id, span in zip(matches[:, 1], char_spans)
        ]


def _mask_spans(text: str, spans: list[tuple[str, int, int, int]], mask: str) -> str:
    parts, masked_end = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start > masked_end or not parts:
            parts += [text[masked_end:start], mask]
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]
