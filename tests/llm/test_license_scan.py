"""Tests for license rules, their keywords and the precedence of overlapping matches."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railtally.llm.license_rules import RULES, LicenseRule
from railtally.llm.license_scan import LicenseScanner, scan_licenses
from tests.llm.corpus import documents, random_sentence
from tests.support import records

SCANNER = LicenseScanner(RULES)


def unsuppressed_labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        label
        for label, *_, is_suppressed in scanner.scan(text.encode())[1]
        if not is_suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("under the GNU General\n * Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("the GNU Affero General Public License v3", ["agpl-3.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        (
            "Copyright (c) 2020. All Rights Reserved. Tous droits réservés.",
            ["copyright", "reserved", "reserved"],
        ),
        ("Distributed under a home-made license", ["unknown"]),
        (
            "Er kam mit der Bahn. Submit licenses; acc by; the general public licensed it.",
            [],
        ),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert unsuppressed_labels(text) == labels


def test_resolves_overlaps_by_priority_and_containment():
    scanner = LicenseScanner(
        [
            LicenseRule("outer", "a", "a b c", 50),
            LicenseRule("twin", "a", "a b c", 50),
            LicenseRule("inner", "b", "b", 50),
            LicenseRule("crossing", "c", "c d", 50),
            LicenseRule("strong", "e", "d e", 90),
        ]
    )

    assert unsuppressed_labels("a b c d", scanner) == ["outer", "crossing"]
    assert unsuppressed_labels("a b c d e b", scanner) == ["outer", "strong", "inner"]


@pytest.mark.parametrize("first", range(0, len(RULES), 25))
@settings(deadline=None, max_examples=12, suppress_health_check=list(HealthCheck))
@given(data=st.data())
def test_every_match_contains_a_rule_keyword(first, data):
    for rule in RULES[first : first + 25]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords.split()) & set(match.split(" ")), (rule, match)


def test_handles_edge_cases_and_reports_word_and_code_point_offsets(spark):
    notice = "🚂 été: CC\tBY-SA!"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (None, notice),
        (3, f"{random_sentence(200_000)} all rights reserved"),
    ]

    results = records(
        scan_licenses(documents(spark, rows, clashing="n_words row scan"))
    )

    assert [row["n_words"] for row in results] == [0, 0, 5, 5, 200_003]
    assert [len(row["detections"]) for row in results] == [0, 0, 2, 2, 1]
    assert [
        (
            match["label"],
            match["first_word"],
            notice[match["start"] : match["end"]],
            match["is_suppressed"],
        )
        for match in results[2]["detections"]
    ] == [("cc-by", 2, "CC\tBY", True), ("cc-by-sa", 2, "CC\tBY-SA", False)]
    assert records(scan_licenses(documents(spark, []))) == []
