"""Multikey quicksort (Bentley and Sedgewick, 1997) over the rows of a byte matrix."""

import numpy as np


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return row indices in lexicographic order. The row width must be a multiple of eight bytes.

    Each partition is split three ways on an eight-byte digit, and only rows equal to the pivot
    advance to the next digit. All unsorted partitions are split in one vectorized NumPy step.
    """
    num_digits = strings.shape[1] // 8
    digits = np.ascontiguousarray(strings).view(">u8").astype(np.uint64).ravel()
    order = np.arange(len(strings))
    rows, rng = order.copy(), np.random.default_rng(0)
    sizes = np.array([len(rows)])
    depths = np.array([0])
    offsets = np.array([0])

    while len(rows):
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        digit = digits[rows * num_digits + depths[partition_ids]]
        candidates = digit[
            np.cumsum(sizes) - 1 - rng.integers(sizes, size=(3, len(sizes)))
        ]
        low = np.minimum(*candidates[:2])
        high = np.maximum(*candidates[:2])
        pivot = np.clip(candidates[2], low, high)[partition_ids]
        side = (digit >= pivot).astype(np.uint8) + (digit > pivot)
        rows = rows[np.argsort(side, kind="stable")]

        split_sizes = (
            np.bincount(partition_ids * 3 + side, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        offsets = (offsets + np.cumsum(split_sizes, axis=0) - split_sizes).ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = split_sizes.ravel()
        unsorted = (sizes > 1) & (depths < num_digits)
        active_mask = np.repeat(unsorted, sizes)
        shift = np.repeat(
            (offsets - np.cumsum(sizes) + sizes)[~unsorted], sizes[~unsorted]
        )
        finished_indices = np.flatnonzero(~active_mask)
        order[finished_indices + shift] = rows[finished_indices]
        rows, sizes = rows[active_mask], sizes[unsorted]
        depths = depths[unsorted]
        offsets = offsets[unsorted]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, in bytes (0 for the first)."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)
