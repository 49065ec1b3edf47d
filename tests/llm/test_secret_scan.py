"""Compare the automaton-based scanner with a backtracking regex engine. All credentials are fake."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm.automata import compile_automaton
from railtally.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import documents, random_sentence
from tests.support import row_multiset, records

BASE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
FRAGMENTS = [
    "token",
    "Api_Key",
    "PASSWD",
    "toKen",
    "AKIA",
    "0123456789ab",
    "ABCD1234",
    *"=: \"'\nfé🚂",
]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(RULES)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=8)
)
def test_base_rules_match_backtracking_regex(scanner, texts):
    actual = scanner.scan([text.encode() for text in texts])

    assert [
        [span[:3] for span in spans if span[0] in BASE_RULES] for spans in actual
    ] == list(map(base_spans, texts))


def test_detects_secrets_at_any_offset_and_across_lane_boundaries(scanner):
    texts = [f"{'é' * n} secret{' ' * n}= {'0a' * 12}" for n in range(700)]
    texts += ["token=token: abcdefgh", "token=" + "f" * 50_000, "0" * 23, "0" * 23]

    actual = scanner.scan([text.encode() for text in texts])

    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(base_spans, texts)
    )


@pytest.mark.parametrize(
    "pattern",
    ["a(b|c)*d", "(ab){2,3}c?", "abcd|bc", "a+|b[^a]?c", "(?i)A.{0,2}D", "(a*b)+"],
)
@settings(deadline=None, max_examples=40)
@given(text=st.text("abcd", max_size=25))
def test_returns_leftmost_longest_matches(pattern, text):
    expected = []
    for start in range(len(text)):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        if ends and (not expected or start >= expected[-1][1]):
            expected.append((start, ends[-1]))

    [actual] = SecretScanner(
        [SecretRule("any", "", re.sub(r"^\(\?i\)(.*)", r"(?i:\1)", pattern))]
    ).scan([text.encode()])

    assert [span[1:3] for span in actual] == expected


def test_equivalent_states_are_merged():
    assert len(compile_automaton(["(a|b)*abb"]).transitions) == 4 + 1
    assert len(compile_automaton(["ax+|bx+|cxx*"]).transitions) == 3 + 1


@pytest.mark.parametrize("pattern", [r"\bkey", "a(?=b)", r"(a)\1", "a*"])
def test_rejects_unsupported_search_patterns(pattern):
    with pytest.raises(ValueError):
        compile_automaton([pattern], search=True)


@pytest.mark.parametrize(
    ("kind", "secret"),
    {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{'X' * 64}\nXX==\n-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{'x' * 12}.eyJ{'y' * 12}.{'z' * 12}",
        "authorization": f"Authorization: Bearer {'x' * 20}",
        "url_password": "://someone:made-up@",
        "session_access": f"ASIA{'X7' * 8}",
        "storage_key": f"AccountKey={'X' * 44}",
        "github": f"ghp_{'x' * 36}",
        "gitlab": f"glpat-{'x' * 20}",
        "google": f"AIza{'x' * 35}",
        "npm": f"npm_{'x' * 36}",
        "pypi": f"pypi-AgE{'x' * 60}",
        "slack": f"xoxb-{'x' * 24}",
        "stripe": f"sk_test_{'x' * 24}",
    }.items(),
)
def test_each_additional_rule_detects_its_format(scanner, kind, secret):
    [actual] = scanner.scan([f"é {secret} and so on".encode()])

    assert [span[:3] for span in actual] == [(kind, 2, 2 + len(secret))]


def test_scans_edge_case_rows_and_redacts_only_secret_values(spark):
    clean_text = random_sentence(200_000)
    secret_text = f'🚂 token = "{"0a" * 20}" end'
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, secret_text),
            (None, secret_text),
            (3, clean_text + secret_text),
        ],
        "secrets",
    )
    redacted_text = '🚂 token = "[REDACTED]" end'

    actual = [
        [tuple(span.values()) for span in row["secrets"]]
        for row in records(scan_secrets(docs_df))
    ]

    expected_spans = [("assign", 2, 51, 11), ("hex", 11, 51, 11)]
    assert actual[:4] == [[], [], expected_spans, expected_spans]
    assert actual[4][0][1] == len(clean_text) + 2
    assert row_multiset(redact_secrets(docs_df), "text") == {
        (None,): 1,
        ("",): 1,
        (redacted_text,): 2,
        (clean_text + redacted_text,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert records(scan_secrets(documents(spark, []), RULES[:1])) == []
