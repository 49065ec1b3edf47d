"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railtally.llm.text import map_text, share

ID_BYTES = 4

# Per-worker cache sizes: permanent entries, and evictable slots for all other words. About 40 MB in total.
CACHED_WORDS = 170_000
WORD_SLOTS = 640_000
_SLOT_BYTES = 32

# Preprocessing steps of a lowercasing BPE tokenizer with end-of-word markers. None crosses a whitespace boundary.
_WORD_BPE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = b".,;:!?"
_PLAIN_WORD_RE = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION.decode()}]*)")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the result into pieces of at most `max_length` tokens.

    Each piece has a `doc_id`, a `piece` index, the `start` and `length` of its tokens, and their
    `ids` as little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token. Rows
    with a duplicate or null `doc_id` are processed like any other. `tokenizer_path` is a `tokenizers`
    library file and only needs to be readable from the driver.
    """
    get_encoder = share(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text("utf-8"))
    )
    packed_eos = _pack_ids([eos_token_id])
    piece_bytes = max_length * ID_BYTES

    def encode_and_split(text: bytes) -> list[bytes]:
        ids = get_encoder().encode(text) + packed_eos
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    return (
        docs.select(
            "doc_id",
            map_text(encode_and_split, "text", "array<binary>").alias("pieces"),
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * max_length).alias("start"),
            (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


class Encoder:
    """Tokenizer wrapper that caches the token ids of common words when the tokenizer config allows it."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        is_word_bpe = all(
            config[name] == step for name, step in _WORD_BPE_STEPS.items()
        )
        ids_fit_uint16 = max(self._tokenizer.get_vocab().values(), default=0) < 1 << 16
        self._words = (
            _TokenIdCache(self._tokenizer) if is_word_bpe and ids_fit_uint16 else None
        )

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed token ids, without adding special tokens."""
        if self._words is None:
            return _pack_ids(_encode(self._tokenizer, text.decode()))
        return _pack_ids(
            np.frombuffer(
                b"".join(map(self._words.__getitem__, text.split())), np.uint16
            )
        )


class _TokenIdCache(dict):
    """Lazily populated cache of each word's 16-bit token ids.

    Common words tend to appear early, so the first `CACHED_WORDS` are never evicted. Later words go into a
    direct-mapped cache and are evicted on collision. Each slot stores the entry length, the word, a space
    and the ids, using about a quarter of the memory of a dict entry.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merges = tokenizer.model
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}
        self._slots = bytearray(WORD_SLOTS * _SLOT_BYTES)

    def __reduce__(self) -> tuple:
        """Pickle only the tokenizer. Pickling its BPE model alongside it would create a second copy."""
        return type(self), (self._tokenizer,)

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha() and (lowercased := letters.lower()) != word:
            # Case and punctuation variants are cheap to recompute, so only the most common ones are cached.
            ids = self[lowercased] + self[word[len(letters) :]]
            if len(self) < CACHED_WORDS // 2:
                self[word] = ids
            return ids
        if len(self) < CACHED_WORDS:
            return self.setdefault(word, self._work_out(word))
        slots = self._slots
        offset = hash(word) % WORD_SLOTS * _SLOT_BYTES
        key = word + b" "
        if slots.startswith(key, offset + 1, end := offset + slots[offset]):
            return slots[offset + 1 + len(key) : end]
        ids = self._work_out(word)
        if (entry_length := 1 + len(key) + len(ids)) <= _SLOT_BYTES:
            slots[offset], slots[offset + 1 : offset + entry_length] = (
                entry_length,
                key + ids,
            )
        return ids

    def _work_out(self, word: bytes) -> bytes:
        """Tokenize a word. Latin letters skip normalisation and pre-tokenization, which dominate tokenizer time."""
        text = word.decode()
        if not (word.isalpha() and word.islower()):
            if not (match := _PLAIN_WORD_RE.fullmatch(text)):
                return array("H", _encode(self._tokenizer, text)).tobytes()
            if (letters := match[1].lower()) != text:
                return self[letters.encode()] + self[match[2].encode()]
            text = text.translate(self._symbols)
        return array("H", [token.id for token in self._merges.tokenize(text)]).tobytes()


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
