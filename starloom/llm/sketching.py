"""Word shingling, exact shingle overlap, and fast similarity sketches.

The sketch follows Dahlgaard, Knudsen and Thorup (FOCS 2017). Each round hashes every shingle to one
bin, and each bin keeps its minimum value, with earlier rounds sorting lower. After as many rounds
as there are bins, each further round assigns all shingles to the next bin in order, which
guarantees that every bin is filled. Processing of a set stops once its sketch is full, which takes
one round for a long text. Two sketches match in a bin with probability equal to the Jaccard
similarity of their sets, and the number of matching bins satisfies the same Chernoff bounds as with
independent MinHash functions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    Words,
    to_list_array,
    matrix_to_list_array,
    splitmix64,
    sizes_to_offsets,
    mark_duplicate_pairs,
)
from starloom.llm.execution import Columns

# Number of low bits stored per bin for estimating similarity.
PLANES = 4
_PARITY_BITS_PER_SHINGLE = 8
_EMPTY = np.iinfo(np.uint64).max
_SAMPLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. `miss` bounds the false negative rate: the probability that a pair exactly at the
    threshold shares no band. More similar pairs are missed far less often. The band and bin counts
    are derived from these settings.
    """

    shingle_words: int = 5
    percent: int = 80
    band_bins: int = 8
    miss: float = 2e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_bins) < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "Sizes must be positive, and the percentage between 1 and 99"
            )

    @property
    def bands(self) -> int:
        """Minimum number of LSH bands that keeps the false negative rate below `miss`."""
        band_match_prob = (self.percent / 100) ** self.band_bins
        return math.ceil(math.log(self.miss) / math.log1p(-band_match_prob))

    @property
    def bins(self) -> int:
        """Sketch size: the bins needed for all bands, rounded up to whole 64-bit words."""
        return -(-self.bands * self.band_bins // 64) * 64

    @property
    def most_differing_bins(self) -> int:
        """Chernoff limit on differing bins; a match exceeds it with probability < `miss` / 100."""
        expected_rate = 1 - self.percent / 100
        for n_differing in range(math.ceil(expected_rate * self.bins), self.bins):
            rate = n_differing / self.bins
            kl_divergence = rate * math.log(rate / expected_rate) + (
                1 - rate
            ) * math.log((1 - rate) / (1 - expected_rate))
            if math.exp(-self.bins * kl_divergence) < self.miss / 100:
                return n_differing
        return self.bins


def compute_fast_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int, n_bins: int, seed: int
) -> np.ndarray:
    """Return an `n_sets` by `n_bins` sketch matrix from element hashes and their set indices."""
    sketches = np.full((n_sets, n_bins), _EMPTY, np.uint64)
    rounds_done = 0
    while len(hashes):
        # Extra rounds do not change a full sketch, so small sets can batch many rounds per step.
        n_rounds = min(
            max(_SAMPLES_PER_STEP // len(hashes), 1), 2 * n_bins - rounds_done
        )
        rounds = np.arange(rounds_done, rounds_done + n_rounds, dtype=np.uint64)[
            :, None
        ]
        round_hashes = splitmix64(
            hashes + splitmix64(rounds + np.uint64(2 * n_bins * seed + 1))
        )
        bin_indices = np.where(
            rounds < n_bins,
            (round_hashes >> 32) * np.uint64(n_bins) >> 32,
            rounds % n_bins,
        )
        flat_indices = set_indices * n_bins + bin_indices.astype(np.int64)
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (rounds << 32 | round_hashes & 0xFFFFFFFF).ravel(),
        )
        has_empty_bins = (sketches == _EMPTY).any(axis=1)[set_indices]
        hashes = hashes[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        rounds_done = rounds_done + n_rounds
    return sketches


def sketch_texts(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Return each text's `n_shingles`, LSH keys (`bands`), and low bin `bits` by bit plane."""
    words, starts, _ = _extract_shingles(batch["text"], similarity.shingle_words)
    hashes = words.window_hashes(similarity.shingle_words)[starts]
    text_indices = words.owner[starts]
    sketches = compute_fast_sketches(
        hashes, text_indices, len(batch), similarity.bins, similarity.seed
    )

    n_used_bins = similarity.bands * similarity.band_bins
    bin_hashes = splitmix64(
        sketches[:, :n_used_bins]
        ^ splitmix64(np.arange(1, n_used_bins + 1, dtype=np.uint64))
    )
    band_keys = bin_hashes.reshape(
        len(batch), similarity.bands, similarity.band_bins
    ).sum(axis=2)
    low_bytes = sketches.astype(np.uint8)
    bit_planes = np.hstack(
        [np.packbits(low_bytes >> plane & 1, axis=1) for plane in range(PLANES)]
    )
    return {
        "n_shingles": np.bincount(text_indices, minlength=len(batch)),
        "bands": matrix_to_list_array(band_keys.view(np.int64)),
        "bits": matrix_to_list_array(bit_planes.view(np.int64)),
    }


def shingle_hashes(width: int, batch: pa.RecordBatch) -> Columns:
    """Return the `hashes` of each text's distinct shingles."""
    words, starts, _ = _extract_shingles(batch["text"], width)
    sizes = np.bincount(words.owner[starts], minlength=len(batch))
    return {
        "hashes": to_list_array(
            words.window_hashes(width)[starts].view(np.int64), sizes
        )
    }


def shingle_parities(width: int, batch: pa.RecordBatch) -> Columns:
    """Return each text's `parity` bitmap, in which every distinct shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). Bitmap sizes are powers
    of two, so a longer bitmap can be XOR-folded to the size of a shorter one.
    """
    words, starts, _ = _extract_shingles(batch["text"], width)
    hashes = splitmix64(words.window_hashes(width)[starts])
    text_indices = words.owner[starts]
    min_sizes = (
        np.bincount(text_indices, minlength=len(batch)) * _PARITY_BITS_PER_SHINGLE // 64
        + 1
    )
    sizes = 1 << np.ceil(np.log2(min_sizes)).astype(np.int64)
    flat_indices = (
        sizes_to_offsets(sizes)[text_indices]
        + (hashes >> 6).astype(np.int64) % sizes[text_indices]
    )
    bitmaps = np.zeros(sizes.sum(), np.uint64)
    np.bitwise_xor.at(bitmaps, flat_indices, np.uint64(1) << (hashes & 63))
    return {"parity": to_list_array(bitmaps.view(np.int64), sizes)}


def shared_shingles(width: int, batch: pa.RecordBatch) -> Columns:
    """Count the shingles shared by `first` and `second`, comparing words rather than hashes."""
    words, starts, shingle_ids = _extract_shingles(
        pa.concat_arrays([batch["first"], batch["second"]]), width
    )
    pair_indices = words.owner[starts] % max(len(batch), 1)
    return {
        "shared": np.bincount(
            pair_indices[mark_duplicate_pairs(pair_indices, shingle_ids)],
            minlength=len(batch),
        )
    }


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, and the start positions and ids of each text's distinct shingles."""
    words = Words.of(pc.ascii_lower(texts))
    starts = np.flatnonzero(
        words.remaining >= np.minimum(words.counts, width)[words.owner]
    )
    shingle_ids = words.window_ids(width)[starts]
    is_first_occurrence = ~mark_duplicate_pairs(words.owner[starts], shingle_ids)
    return words, starts[is_first_occurrence], shingle_ids[is_first_occurrence]
