"""Vectorized text operations on Arrow batches, using flat NumPy arrays to avoid per-word loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow binary array from the output of `flatten_bytes` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mark_duplicate_pairs(
    first: np.ndarray, second: np.ndarray, keep: str | bool = "first"
) -> np.ndarray:
    """Flag duplicate 32-bit integer pairs, excluding the first occurrence unless `keep=False`."""
    return pd.Series(first.astype(np.int64) << 32 | second).duplicated(keep).to_numpy()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`. `ids` holds each word's vocabulary index and `owner` its text index."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary, ids[is_nonempty], text_indices[is_nonempty], len(texts)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.bincount(self.owner, minlength=self.text_count)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.ids))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return segment_sums(word_values, sizes_to_offsets(self.counts))

    def ahead(self, word_values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words ahead, like SQL `lead`, or 0 past the end of the text."""
        return np.roll(word_values, -offset) * (self.remaining > offset)

    def window_ids(self, ngram_size: int) -> np.ndarray:
        """Return a collision-free ID for the n-gram starting at each word, truncated at the text's end."""
        ids, span = self.ids + 1, 1
        while span < ngram_size:
            offset = min(span, ngram_size - span)
            ids = pd.factorize(ids << 32 | self.ahead(ids, offset))[0] + 1
            span += offset
        return ids

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Return 64-bit n-gram hashes that, unlike `window_ids`, are stable across batches."""
        data, offsets = flatten_bytes(self.vocabulary)
        indexed_bytes = (segment_positions(np.diff(offsets)) + 1).astype(
            np.uint64
        ) << 8 | data
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(splitmix64(indexed_bytes))]
        )
        hashes = word_hashes = np.diff(prefix_sums[offsets])[self.ids]
        for word_offset in range(1, ngram_size):
            hashes = splitmix64(hashes) + self.ahead(word_hashes, word_offset)
        return hashes
