"""A byte-level BPE tokenizer implemented as two deterministic finite-state transducers.

The splitter implements the pre-tokenization regex and marks where each pre-token starts. The merger
applies BPE to a pre-token, with each transition recording the number of tokens emitted. To avoid a
sequential pass, both split the input into chunks and process them in a vectorized batch, mapping
each possible start state to an end state. A prefix scan over these maps then resolves the actual
start state of every chunk.
"""

import json
from collections.abc import Callable
from enum import IntEnum

import numpy as np
import pandas as pd

from starloom.llm.arrays import sizes_to_offsets, segment_positions, segment_sums

# Character classes of the pre-tokenization regex. Four letter classes cover the contractions
# 's 't 'm 'd 're 've 'll, and END marks text boundaries and special tokens.
Kind = IntEnum("Kind", "LETTER STMD RV E L DIGIT OTHER QUOTE BLANK SPACE END", start=0)
State = IntEnum(
    "State", "BETWEEN LETTERS DIGITS OTHERS QUOTE QUOTE_RV QUOTE_L BLANK SPACE", start=0
)
CUT_HERE, CUT_BEFORE_LAST = 1, 2

_SPLITTER_CHUNK_SIZE = 64
_MERGER_CHUNK_SIZE = 256
_MOST_TRANSITIONS = 600_000
# A transition is packed into one integer: next state in the high bits, token count in the low bits.
_COUNT_BITS = 24


def compute_chunk_start_states(state_maps: np.ndarray) -> np.ndarray:
    """Return the start state of each chunk, given that the first chunk starts in state 0.

    `state_maps[c, s]` is the end state of chunk c when started in state s. Composing adjacent maps
    pairwise and recursing takes O(n) work in O(log n) vectorized steps.
    """
    start_states = np.zeros(len(state_maps), np.int64)
    if len(state_maps) > 1:
        pair_maps = state_maps[::2].copy()
        pair_maps[: len(state_maps) // 2] = np.take_along_axis(
            state_maps[1::2], state_maps[:-1:2], axis=1
        )
        start_states[::2] = compute_chunk_start_states(pair_maps)
        start_states[1::2] = state_maps[
            np.arange(0, len(state_maps) - 1, 2), start_states[:-1:2]
        ]
    return start_states


def find_pretoken_starts(kinds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of pre-token start positions, given each character's class."""
    padding = _SPLITTER_CHUNK_SIZE - len(kinds) % _SPLITTER_CHUNK_SIZE
    padded = np.pad(kinds, (0, padding), constant_values=Kind.END)
    steps = np.ascontiguousarray(padded.reshape(-1, _SPLITTER_CHUNK_SIZE).T) * np.uint8(
        len(State)
    )
    state_maps = np.repeat(
        np.arange(len(State), dtype=np.uint8)[:, None], steps.shape[1], axis=1
    )
    for step in steps:
        state_maps = _NEXT_STATE.take(state_maps + step)

    states = compute_chunk_start_states(state_maps.T).astype(np.uint8)
    flags = np.empty_like(steps)
    for position, step in enumerate(steps):
        flags[position], states = _CUTS.take(states + step), _NEXT_STATE.take(
            states + step
        )
    flags = flags.T.ravel()
    return (flags[:-1] & CUT_HERE | flags[1:] & CUT_BEFORE_LAST)[: len(kinds)] > 0


def _split_transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and boundary flags. Some boundaries need one character of lookahead."""
    if state == State.QUOTE and kind in (Kind.STMD, Kind.RV, Kind.L):
        return {
            Kind.STMD: State.BETWEEN,
            Kind.RV: State.QUOTE_RV,
            Kind.L: State.QUOTE_L,
        }[kind], 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        if kind == (Kind.E if state == State.QUOTE_RV else Kind.L):
            return State.BETWEEN, 0
        next_state, flags = _split_transition(State.LETTERS, kind)
        return next_state, flags | CUT_BEFORE_LAST
    if kind == Kind.END:
        return State.BETWEEN, CUT_HERE
    if kind in (Kind.BLANK, Kind.SPACE):
        return State[kind.name], 0 if state in (State.BLANK, State.SPACE) else CUT_HERE

    run_states = {
        Kind.DIGIT: State.DIGITS,
        Kind.OTHER: State.OTHERS,
        Kind.QUOTE: State.OTHERS,
    }
    run_state = run_states.get(kind, State.LETTERS)
    if state == State.BLANK:
        return run_state, CUT_BEFORE_LAST
    if run_state == (State.OTHERS if state == State.QUOTE else state):
        return run_state, 0
    flags = CUT_HERE | CUT_BEFORE_LAST if state == State.SPACE else CUT_HERE
    return State.QUOTE if kind == Kind.QUOTE else run_state, flags


_NEXT_STATE, _CUTS = np.array(
    [_split_transition(state, kind) for kind in Kind for state in State], np.uint8
).T.copy()


class BpeTokenCounter:
    """Count BPE tokens per pre-token using a transducer compiled from the merge rules.

    A state holds the bytes since the last token boundary that further input cannot change. The
    state space is finite but large, so transitions are compiled on first use and cached, as in a
    lazy DFA regex engine. The cache is cleared when full, which affects only performance.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._made_by = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        for rank, pair in enumerate(merges):
            undefined = (
                len(part) > 1 and self._made_by.get(part, (rank,))[0] >= rank
                for part in pair
            )
            if any(undefined) or self._made_by[b"".join(pair)][0] != rank:
                raise ValueError(
                    "Each token must come from one merge of earlier tokens"
                )
        self._growing = {
            token[:end] for token in self._made_by for end in range(1, len(token))
        }
        self._reset()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        chunk_counts = -(-np.diff(offsets) // _MERGER_CHUNK_SIZE)
        begin = np.repeat(offsets[:-1], chunk_counts)
        end = np.repeat(offsets[1:], chunk_counts)
        starts = begin + segment_positions(chunk_counts) * _MERGER_CHUNK_SIZE
        stops = np.minimum(starts + _MERGER_CHUNK_SIZE, end)
        non_initial = np.flatnonzero(starts > begin)

        # A start state is a suffix of the bytes before the chunk, so its length identifies it. The
        # state maps get one column for each pending length that a chunk can end with.
        lengths = [0]
        runs = [self._run(data, starts, stops, stops == end)]
        for run in runs:
            for length in sorted(set(pd.unique(run[0]).tolist()) - set(lengths)):
                replay_starts = np.maximum(
                    starts[non_initial] - length, begin[non_initial]
                )
                runs.append(runs[0].copy())
                runs[-1][:, non_initial] = self._run(
                    data, replay_starts, stops[non_initial], (stops == end)[non_initial]
                )
                lengths.append(length)

        pending_lengths, emitted = np.stack(runs, axis=2)
        column_by_length = np.zeros(max(lengths) + 1, np.int32)
        column_by_length[lengths] = np.arange(len(lengths))
        start_states = compute_chunk_start_states(column_by_length[pending_lengths])
        return segment_sums(
            emitted[np.arange(len(start_states)), start_states],
            sizes_to_offsets(chunk_counts),
        )

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        is_final: np.ndarray,
    ) -> np.ndarray:
        """Run chunks in lockstep from the empty state; return pending lengths and token counts."""
        if len(self._table) > _MOST_TRANSITIONS:
            self._reset()
        states, emitted = np.zeros((2, len(starts)), np.int64)
        active, step = np.arange(len(starts)), 0
        while len(active):
            codes, keys = pd.factorize(
                states[active] << 8 | data[starts[active] + step]
            )
            transitions = np.fromiter(
                map(self._table.__getitem__, keys.tolist()), np.int64
            )[codes]
            states[active] = transitions >> _COUNT_BITS
            emitted[active] += transitions & (1 << _COUNT_BITS) - 1
            step += 1
            active = active[starts[active] + step < stops[active]]

        codes, unique_states = pd.factorize(states)
        last_sizes = [self._states[state][1] for state in unique_states.tolist()]
        pending_lengths = np.fromiter(map(len, last_sizes), np.int64)[codes]
        flushed = np.fromiter(
            (_count_tokens_before(len(x), x) for x in last_sizes), np.int64
        )[codes]
        return np.array(
            [pending_lengths * ~is_final, emitted + flushed * is_final], np.int32
        )

    def _reset(self) -> None:
        # Each state stores its pending bytes and, for each prefix, the size of the last token.
        self._states: list[tuple[bytes, bytes]] = [(b"", b"")]
        self._numbers = {b"": 0}
        self._table = _LazyTransitionTable(self._compile)

    def _compile(self, key: int) -> int:
        pending, last_sizes = self._states[key >> 8]
        pending += bytes([key & 0xFF])
        last_sizes += bytes([self._last_token_size(pending, last_sizes)])

        # Further input may extend a token starting at any of these positions. Backtrack to their
        # common token boundary; all tokens before it are final.
        positions = {
            start for start in range(len(pending)) if pending[start:] in self._growing
        }
        positions.add(len(pending))
        while len(positions) > 1:
            rightmost = max(positions)
            positions.remove(rightmost)
            positions.add(rightmost - last_sizes[rightmost - 1])
        boundary = positions.pop()

        suffix = pending[boundary:]
        state_id = self._numbers.setdefault(suffix, len(self._states))
        if state_id == len(self._states):
            self._states.append((suffix, last_sizes[boundary:]))
        return state_id << _COUNT_BITS | _count_tokens_before(boundary, last_sizes)

    def _last_token_size(self, text: bytes, last_sizes: bytes) -> int:
        """Return the size of the last token, found by merging leftwards from the last byte.

        A merge applies only if it ranks before the merge that would consume the left neighbour.
        """
        start = len(text) - 1
        while start:
            left_token = text[start - last_sizes[start - 1] : start]
            token = text[start:]
            rank_limit = len(self._made_by)
            new_start = start
            while True:
                rank, right = self._made_by.get(left_token + token, (rank_limit, b""))
                if rank < rank_limit and right == token:
                    new_start = start - len(left_token)
                if len(left_token) == 1:
                    break
                rank_limit, left_token = self._made_by[left_token]
            if new_start == start:
                break
            start = new_start
        return len(text) - start


def parse_byte_merges(tokenizer_json: str) -> list[tuple[bytes, bytes]]:
    """Parse a byte-level tokenizer's merges, decoding its printable characters back to bytes."""
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
    )
    merges = json.loads(tokenizer_json)["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]


def _count_tokens_before(position: int, last_sizes: bytes) -> int:
    token_count = 0
    while position:
        position = position - last_sizes[position - 1]
        token_count = token_count + 1
    return token_count


class _LazyTransitionTable(dict):
    def __init__(self, compile_entry: Callable[[int], int]) -> None:
        super().__init__()
        self._compile_entry = compile_entry

    def __missing__(self, key: int) -> int:
        self[key] = entry = self._compile_entry(key)
        return entry
