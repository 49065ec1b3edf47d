"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns are parsed with Python's `re` parser. Literals, character classes, groups, alternation,
greedy quantifiers and the `i` flag are supported; anchors, lookarounds and backreferences are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _constants, _parser
from typing import NamedTuple

import numpy as np

# Delimiter for concatenated texts. This byte never occurs in valid UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"

_TEXT_BYTES = bytes(range(SEPARATOR[0]))
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA. `transitions[state, byte]` is the next state; `accepts[state, n]` marks a match of pattern n."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @property
    def idle(self) -> int:
        """The state in which no match is in progress."""
        return int(self.transitions[self.start, SEPARATOR[0]])

    def match_ends(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Scan `data` once and return the exclusive end offset and pattern index of each match."""
        states = self._states(data)
        offsets = np.flatnonzero(self.accepts.any(axis=1)[states])
        hits, pattern_ids = np.nonzero(self.accepts[states[offsets]])
        return offsets[hits] + 1, pattern_ids

    def match_starts(self, data: bytes, ends: Sequence[int]) -> list[int]:
        """Return match start offsets for the ascending `ends`. Requires a backward search automaton."""
        table = self.transitions.data
        accepts = self.accepts.data
        idle = self.idle
        starts, offset = [], len(data)
        for end in reversed(ends):
            if end > offset:
                continue
            state = self.start
            for offset in range(end - 1, -1, -1):
                state = table[state, data[offset]]
                if accepts[state, 0]:
                    starts.append(offset)
                elif state == idle:
                    break
        return starts[::-1]

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end of the longest match at `start`, or `start` if none. Requires an anchored automaton."""
        table = self.transitions.data
        accepts = self.accepts.data
        idle = self.idle
        state, end = self.start, start
        for offset in range(start, stop):
            state = table[state, data[offset]]
            if accepts[state, 0]:
                end = offset + 1
            elif state == idle:
                break
        return end

    def _states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that run speculatively in lockstep, each from the start state.
        Each lane is then rescanned from its actual entry state until it converges with the speculative run.
        """
        padded = np.frombuffer(data + SEPARATOR * (-len(data) % _LANE_BYTES), np.uint8)
        columns = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        trace = np.empty(columns.shape, np.int32)
        flat_table = self.transitions.ravel()
        lane_states = np.full(columns.shape[1], self.start, np.int32)
        for step, column in enumerate(columns):
            lane_states = trace[step] = flat_table.take((lane_states << 8) + column)

        states = trace.T.ravel()[: len(data)]
        table = self.transitions.data
        speculative_states = states.data
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(lane_start, len(data)):
                state = table[speculative_states[offset - 1], data[offset]]
                if state == speculative_states[offset]:
                    break
                speculative_states[offset] = state
        return states


def compile_automaton(
    patterns: Sequence[str],
    *,
    search: bool = False,
    backward: bool = False,
    shortest: bool = False,
) -> Automaton:
    """Compile all patterns into a single DFA using subset construction and minimisation.

    `search` lets a match start anywhere, and `backward` matches from right to left. `shortest`
    stops each match at its earliest possible end, which avoids state explosion when many patterns
    have open-ended suffixes.
    """
    nfa = _GlushkovNFA(backward)
    parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
    fragments = [nfa.add(items, items.state.flags) for items in parsed]
    union = _union_fragments(fragments)
    if search and union.may_be_empty:
        raise ValueError("a pattern to search for must not match the empty text")
    byte_classes = list(dict.fromkeys(nfa.reading))

    def get_next_state(matched: int) -> tuple[int, tuple[bool, ...]]:
        """Return the DFA state after `matched`: the possible next positions and an accept flag per pattern."""
        next_positions = union.first if search else 0
        for position in _iter_set_bits(matched & ~union.last if shortest else matched):
            next_positions |= nfa.following[position]
        return next_positions, tuple(
            bool(matched & fragment.last) for fragment in fragments
        )

    states = [(union.first, (False,) * len(fragments))]
    state_ids = {states[0]: 0}
    target_ids = {}
    rows = []
    for next_positions, _ in states:
        matched_masks = [next_positions & byte_class for byte_class in byte_classes]
        for matched in set(matched_masks).difference(target_ids):
            target_ids[matched] = state_ids.setdefault(
                state := get_next_state(matched), len(states)
            )
            if target_ids[matched] == len(states):
                states.append(state)
        rows.append([target_ids[matched] for matched in matched_masks])

    table = np.array(rows)
    accepts = np.array([accept_flags for _, accept_flags in states])
    class_ids, representatives = _find_equivalent_states(table, accepts)
    transitions = class_ids[table[representatives]][
        :, [byte_classes.index(mask) for mask in nfa.reading]
    ]
    return Automaton(
        np.ascontiguousarray(transitions, np.int32),
        accepts[representatives],
        int(class_ids[0]),
    )


def _find_equivalent_states(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's equivalence class and one representative per class, using Moore's algorithm."""
    signatures, n_classes = accepts, 0
    while True:
        _, representatives, class_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_classes:
            return class_ids, representatives
        signatures = np.column_stack([class_ids, class_ids[table]])
        n_classes = len(representatives)


class _Fragment(NamedTuple):
    """A subpattern, described by its sets of first and last positions, stored as bitmasks."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _GlushkovNFA:
    """A Glushkov NFA, with one state for each pattern position that consumes a byte."""

    def __init__(self, backward: bool) -> None:
        self.backward = backward
        self.reading = [0] * 256
        self.following: list[int] = []

    def add(self, items: Iterable[tuple], flags: int) -> _Fragment:
        parts = [self._item(opcode, value, flags) for opcode, value in items]
        return self._chain(reversed(parts) if self.backward else parts)

    def _item(self, opcode: int, value: object, flags: int) -> _Fragment:
        if opcode in (
            _constants.LITERAL,
            _constants.NOT_LITERAL,
            _constants.IN,
            _constants.ANY,
        ):
            position_mask = 1 << len(self.following)
            self.following.append(0)
            item_regex = _compiler.compile(
                _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
            )
            for byte in b"".join(item_regex.findall(_TEXT_BYTES)):
                self.reading[byte] |= position_mask
            return _Fragment(position_mask, position_mask, False)
        if opcode is _constants.BRANCH:
            return _union_fragments([self.add(items, flags) for items in value[1]])
        if opcode is _constants.SUBPATTERN:
            _, added_flags, removed_flags, items = value
            return self.add(items, (flags | added_flags) & ~removed_flags)
        if opcode is _constants.MAX_REPEAT:
            return self._repeat(*value, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _repeat(
        self, min_count: int, max_count: int, items: Iterable[tuple], flags: int
    ) -> _Fragment:
        is_unbounded = max_count is _constants.MAXREPEAT
        copies = [
            self.add(items, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._link(copies[-1], copies[-1])
        optional = _Fragment()
        for copy in reversed(copies[min_count:]):
            optional = self._chain([copy, optional])._replace(may_be_empty=True)
        return self._chain([*copies[:min_count], optional])

    def _chain(self, parts: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for part in parts:
            self._link(combined, part)
            combined = _Fragment(
                combined.first | (part.first if combined.may_be_empty else 0),
                part.last | (combined.last if part.may_be_empty else 0),
                combined.may_be_empty and part.may_be_empty,
            )
        return combined

    def _link(self, source: _Fragment, target: _Fragment) -> None:
        for position in _iter_set_bits(source.last):
            self.following[position] |= target.first


def _union_fragments(fragments: Sequence[_Fragment]) -> _Fragment:
    first_masks, last_masks, may_be_empty = zip(*fragments)
    return _Fragment(sum(first_masks), sum(last_masks), any(may_be_empty))


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (position := mask.bit_length() - 1)
        mask ^= 1 << position
