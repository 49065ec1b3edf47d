"""Tests comparing tokenization with the reference tokenizer, and packing with brute-force best fit."""

from __future__ import annotations

import os
import pickle
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtally.llm import tokenizing
from railtally.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from railtally.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpus import documents, random_sentence, with_dummy_columns
from tests.support import row_multiset, create_df, records

FRAGMENTS = [
    "The",
    "'s",
    "ÉTÉ",
    "e\u0301",
    "J\u030c",
    "ΟΔΟΣ",
    "İ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *"🚂\u2003",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_contiguous_sequences(pieces: list[dict], capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece["offset"], piece["length"])):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(2)
    alphabet = [*map(chr, range(300)), *FRAGMENTS * 9, *" .,!" * 30]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(4000)]

    for text in [
        *texts,
        *(f"a{letter} {letter}." for letter in alphabet),
        random_sentence(500),
    ]:
        assert (
            unpack_token_ids(encoder.encode(text.encode()))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("slots", [1, 7])
def test_unpickled_encoder_handles_cache_slot_collisions(slots, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 0)
    monkeypatch.setattr(tokenizing, "WORD_SLOTS", slots)
    encoder = pickle.loads(pickle.dumps(Encoder(Path(tokenizer_path()).read_text())))
    words = [
        "a",
        "a\0",
        "ab",
        "Ab.",
        "...",
        "é",
        "É!",
        *("zq" * n for n in range(1, 20)),
    ]
    text = " ".join(random.Random(5).choices(words, k=3000))

    expected = (
        Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    )
    assert unpack_token_ids(encoder.encode(text.encode())) == expected


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda limit: st.tuples(st.just(limit), st.lists(st.integers(0, limit)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)

    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)

    assert sorted(np.bincount(bins, lengths)) == sorted(bin_loads)


def test_edge_case_documents_round_trip_through_packing(spark):
    duplicate_text = random_sentence(30, "twice")
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, "no id"),
        (4, random_sentence(20_000)),
        (5, "a " * 63),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter(
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [1]]
        for start in range(0, len(ids), 64)
    )

    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows, "ids piece length"), tokenizer_path(), 64, 1
        ),
        64,
    )

    assert_contiguous_sequences(records(packed_df), 64)
    assert expected == Counter(
        (doc_id, tuple(ids))
        for row in records(assemble_sequences(packed_df))
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(unpack_token_ids(row["ids"]), np.cumsum(row["lengths"])),
        )
    )


def test_sharding_adds_few_sequences_and_invalid_lengths_are_unassigned(spark):
    lengths = random.Random(4).choices(range(1, 50), k=2000)
    pieces_df = with_dummy_columns(
        create_df(spark, [(n,) for n in [*lengths, None, -1, 101]], "length long"),
        "key row offset",
    )

    packed_df = pack_pieces(pieces_df, 100, pieces_per_shard=400)

    assert row_multiset(packed_df.filter("sequence_id IS NULL"), "length") == {
        (None,): 1,
        (-1,): 1,
        (101,): 1,
    }
    assert (
        assert_contiguous_sequences(records(packed_df.dropna()), 100)
        <= sum(lengths) / 100 + 6
    )


def test_empty_input_returns_no_packed_pieces(spark):
    assert (
        records(
            pack_pieces(
                tokenize_into_pieces(documents(spark, []), tokenizer_path(), 64, 1), 64
            )
        )
        == []
    )
