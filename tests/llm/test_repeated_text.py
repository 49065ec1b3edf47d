"""Tests for text deduplication, checked against a sequential scan of the corpus."""

from __future__ import annotations

import random
from collections import Counter

from railtally.llm.repeated_text import (
    PARAGRAPH_SEPARATOR,
    TextDedupConfig,
    remove_repeated_text,
)
from tests.llm.corpus import collect_by_id, documents, random_words, random_sentence
from tests.support import row_multiset, create_df, records


def remove_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(8)
    lines = ["hot line"] * 40 + [
        random_sentence(rng.randint(2, 9), n) for n in range(80)
    ]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randint(1, 8)))
        for n in rng.sample(range(99), 40)
    }

    results = collect_by_id(
        remove_repeated_text(
            documents(spark, texts.items(), clashing="rank cuts row removed")
        )
    )

    seen = set()
    for n, text in sorted(texts.items()):
        new_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(new_lines)
        assert (
            results[n]["text"]
            == "\n".join(new_lines)
            == remove_spans(text, results[n]["removed"])
        )


def test_deduplicates_normalized_paragraphs_by_rank_with_code_point_offsets(spark):
    rows = [
        (1, "🚂 own\n\nE\u0301TE\u0301  comes\nsoon\n \nYes\n\nend", 2),
        (2, "été comes soon\n\nYes", 1),
        (3, "été comes soon", None),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, priority int")

    results = collect_by_id(
        remove_repeated_text(
            docs_df, TextDedupConfig(PARAGRAPH_SEPARATOR, min_words=2), rank="priority"
        )
    )

    assert [results[n]["text"] for n in (1, 2, 3)] == [
        "🚂 own\n\nYes\n\nend",
        rows[1][1],
        "",
    ]
    assert results[1]["removed"] == [{"start": 7, "end": 27}]


def test_detects_duplicate_passage_at_any_offset_and_preserves_other_text(spark):
    passage = random_words(50, "passage")
    words_by_doc = {
        n: [f"{word}{n}" for word in random_words(60_000 if n == 9 else 90, n)]
        for n in range(30)
    }
    texts = {
        n: " ".join(words[: -n - 1] + passage * (n > 4) + words[-n - 1 :])
        for n, words in words_by_doc.items()
    }

    results = collect_by_id(
        remove_repeated_text(
            documents(spark, texts.items()), TextDedupConfig(passage_words=50)
        )
    )

    for n, text in texts.items():
        removed = Counter(text.split()) - Counter(results[n]["text"].split())
        assert (
            removed.total() >= 34 and removed <= Counter(passage)
            if n > 5
            else results[n]["text"] == text
        )


def test_removes_duplicate_passages_at_exact_boundaries(spark):
    source = random_words(300, "source")
    passage = random_sentence(57, "refrain")
    rng = random.Random(3)
    rows = [
        (0, " ".join(source)),
        (1, " ".join(source)),
        (2, f"a {passage} b {passage} c"),
        (3, None),
    ]
    expected = [rows[0], (1, ""), (2, f"a {passage} b c"), rows[3]]
    for n in range(4, 30):
        unique_parts = [
            [
                f"{word}{n}"
                for word in random_words(rng.choice([1, 5, 40]), f"{n} {part}")
            ]
            for part in range(3)
        ]
        excerpt_a, excerpt_b = (
            source[start : start + rng.randint(50, 90)]
            for start in rng.sample(range(250), 2)
        )
        rows += [
            (
                n,
                " ".join(
                    unique_parts[0]
                    + excerpt_a
                    + unique_parts[1]
                    + excerpt_b
                    + unique_parts[2] * (n % 2)
                ),
            )
        ] * 2
        expected += [
            (n, " ".join(unique_parts[0] + unique_parts[1] + unique_parts[2] * (n % 2)))
        ] * 2

    result_df = remove_repeated_text(
        documents(spark, rows), TextDedupConfig(passage_words=50)
    )

    assert row_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_handles_nulls_blanks_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a\nb"),
        (4, "a\nb"),
        (5, "b\nc"),
        (5, "b\nc"),
        (None, "c\nd"),
    ]

    result_df = remove_repeated_text(documents(spark, rows))

    assert row_multiset(result_df, "doc_id", "text") == Counter(
        [*rows[:5], (5, "c"), (5, "c"), (None, "d")]
    )
    assert records(remove_repeated_text(documents(spark, []))) == []
