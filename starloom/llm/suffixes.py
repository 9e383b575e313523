"""A sparse suffix array that still finds every repeated window of a fixed length.

Each window is anchored at its minimizer: the position where the next `lead` bytes have the
smallest hash. This depends only on the window's bytes, so equal windows have their anchors at the
same offset. Adjacent windows usually share an anchor, and only suffixes that start at an anchor
are sorted, about one in 39 for 100-byte windows. Each suffix stores only the left and right
context that its windows cover. Two windows are equal if and only if their suffixes match far
enough in both directions. Hashes only select anchors; matching always compares bytes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import mark_duplicate_pairs
from starloom.llm.multikey import common_prefix_lengths, argsort_strings

# `left` and `right` count the context bytes before and from the anchor. Consecutive duplicates of
# a suffix, as in a run of one character, are collapsed into the first; they end at `echo_end`.
POSITION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<u4"),
        ("anchor", "<i4"),
        ("echo_end", "<i4"),
        ("left", "<i4"),
        ("right", "<i4"),
    ]
)
_SEGMENT_WINDOWS = 1 << 17
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SuffixLayout:
    """Sizes derived from the window length. A row holds `before` bytes and then `after` bytes."""

    window: int

    @property
    def lead(self) -> int:
        """The length in bytes of the prefix that determines a suffix's bucket."""
        return 8 * min(max(self.window // 32, 1), 4)

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a window to its anchor."""
        return self.window - self.lead

    @property
    def before(self) -> int:
        """The number of bytes reserved before the anchor, aligned to the sort's 8-byte digits."""
        return self.reach // 8 * 8 + 8

    @property
    def after(self) -> int:
        """The number of bytes reserved from the anchor onwards."""
        return -(-self.window // 8) * 8


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes, each stored as a position and a zero-padded row of context bytes."""

    layout: SuffixLayout
    places: np.ndarray
    rows: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "Suffixes":
        return Suffixes(self.layout, self.places[chosen], self.rows[chosen])

    @property
    def leads(self) -> np.ndarray:
        """The prefix of each suffix, as a fixed-width byte string that NumPy can compare."""
        start, size = self.layout.before, self.layout.lead
        return (
            np.ascontiguousarray(self.rows[:, start : start + size])
            .view(f"S{size}")
            .ravel()
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress positions and rows. Positions are stored by byte plane, as most bytes are zero."""
        planes = self.places.view(np.uint8).reshape(-1, POSITION_DTYPE.itemsize).T
        return compressor.compress(planes.tobytes()), compressor.compress(
            self.rows.tobytes()
        )

    @classmethod
    def unpack(
        cls, layout: SuffixLayout, blocks: Iterable[tuple[bytes, bytes]]
    ) -> "Suffixes":
        """Decompress and concatenate blocks produced by `pack`."""
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for block in blocks:
            planes, rows = (
                np.frombuffer(decompress(compressed), np.uint8) for compressed in block
            )
            positions = (
                planes.reshape(POSITION_DTYPE.itemsize, -1)
                .T.ravel()
                .view(POSITION_DTYPE)
            )
            parts.append(cls(layout, positions, rows.reshape(len(positions), -1)))
        return cls.join(layout, parts)

    @classmethod
    def join(cls, layout: SuffixLayout, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate the suffixes of zero or more parts."""
        empty_rows = np.zeros((0, layout.before + layout.after), np.uint8)
        positions = np.concatenate(
            [np.zeros(0, POSITION_DTYPE), *(part.places for part in parts)]
        )
        return cls(
            layout,
            positions,
            np.concatenate([empty_rows, *(part.rows for part in parts)]),
        )


def build_anchored_suffixes(
    data: np.ndarray, offsets: np.ndarray, layout: SuffixLayout
) -> Suffixes:
    """Build the suffixes that cover all windows of the texts. `doc` is the index of the text."""
    starts = range(0, len(data) - layout.window + 1, _SEGMENT_WINDOWS)
    return Suffixes.join(
        layout,
        [_build_segment_suffixes(data, offsets, layout, start) for start in starts],
    )


def mark_repeated_windows(suffixes: Suffixes) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence.

    Entry [i, d] is for the window that starts `d` bytes before anchor `i`.
    """
    layout = suffixes.layout
    window = suffixes.layout.window
    order = argsort_strings(suffixes.rows[:, layout.before :])
    lcp = common_prefix_lengths(suffixes.rows[order, layout.before :])
    # A suffix has its longest common prefix (LCP) with a neighbour in sort order. If that plus its
    # left context is shorter than a window, the suffix cannot match and is pruned.
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))
    candidates = order[max_lcp + suffixes.places["left"][order] >= window]

    positions = suffixes.places[candidates]
    rows = suffixes.rows[candidates]
    forward_lcp = common_prefix_lengths(rows[:, layout.before :])
    reversed_left = rows[:, layout.before - 1 :: -1]
    backward_order = argsort_strings(reversed_left)
    backward_lcp = common_prefix_lengths(reversed_left[backward_order])
    backward_rank = np.argsort(backward_order)
    corpus_order = np.lexsort(
        (positions["anchor"], positions["variant"], positions["doc"])
    )
    left = positions["left"][corpus_order]
    right = positions["right"][corpus_order]

    repeated = np.zeros((len(order), layout.reach + 1), bool)
    for lookback in range(layout.reach + 1):
        covering = corpus_order[(left >= lookback) & (right >= window - lookback)]
        forward_groups = np.cumsum(forward_lcp < window - lookback)[covering]
        backward_groups = np.cumsum(backward_lcp < lookback)[backward_rank[covering]]
        repeated[candidates[covering], lookback] = mark_duplicate_pairs(
            forward_groups, backward_groups
        )
    return repeated


def _find_anchors(data: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    """Return the anchor of every window in `data`, breaking hash ties by leftmost position."""
    digits = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - layout.lead + 1
    hashes = np.zeros(count, np.uint64)
    for start in range(0, layout.lead, 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ digits[start : start + count]
        ) * _ODD_MULTIPLIER
    rolling_min = hashes & ~_LOW_32_BITS_MASK | np.arange(count, dtype=np.uint64)
    span = 1
    while span <= layout.reach:
        step = min(span, layout.reach + 1 - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    return (rolling_min & _LOW_32_BITS_MASK).astype(np.int64)


def _build_segment_suffixes(
    data: np.ndarray, offsets: np.ndarray, layout: SuffixLayout, start: int
) -> Suffixes:
    """Build the suffixes for a bounded segment of windows, which may begin and end inside a text."""
    window = layout.window
    data = data[start : start + _SEGMENT_WINDOWS + window - 1]
    offsets = offsets - start
    anchors = _find_anchors(data, layout)
    is_new_suffix = np.diff(anchors, prepend=-1) != 0
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_new_suffix[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    context_starts = np.flatnonzero(is_new_suffix)
    context_ends = np.append(context_starts[1:], len(anchors)) - 1 + window
    doc_indices = np.searchsorted(offsets, context_starts, "right") - 1
    in_doc = context_ends <= offsets[doc_indices + 1]
    context_starts = context_starts[in_doc]
    context_ends = context_ends[in_doc]
    doc_indices = doc_indices[in_doc]

    anchor = anchors[context_starts]
    positions = np.zeros(len(context_starts), POSITION_DTYPE)
    positions["doc"], positions["anchor"] = doc_indices, anchor - offsets[doc_indices]
    positions["left"], positions["right"] = (
        anchor - context_starts,
        context_ends - anchor,
    )
    rows = _build_context_rows(data, anchor, positions, layout)

    repeats_previous = np.zeros(len(rows), bool)
    shape = positions[["doc", "left", "right"]]
    same_shape = np.flatnonzero(shape[1:] == shape[:-1])
    repeats_previous[same_shape + 1] = (rows[same_shape] == rows[same_shape + 1]).all(
        axis=1
    )
    first_in_run = np.flatnonzero(~repeats_previous)
    last_in_run = np.append(first_in_run, len(rows))[1:] - 1
    run_ends = (context_ends - offsets[doc_indices])[last_in_run]
    positions["echo_end"][first_in_run] = np.where(
        last_in_run > first_in_run, run_ends, 0
    )
    return Suffixes(layout, positions, rows)[first_in_run]


def _build_context_rows(
    data: np.ndarray, anchor: np.ndarray, positions: np.ndarray, layout: SuffixLayout
) -> np.ndarray:
    width = layout.before + layout.after
    rows = sliding_window_view(np.pad(data, (layout.before, layout.after)), width)[
        anchor
    ]
    mask_from_column = np.triu(np.full((width + 1, width), 0xFF, np.uint8))
    rows &= mask_from_column[layout.before - positions["left"]]
    rows &= ~mask_from_column[layout.before + positions["right"]]
    return rows
