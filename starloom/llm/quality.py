"""Text quality filters based on word statistics and compression ratios.

Prose of a given length has a compression ratio within a narrow band. Repeated boilerplate and
keyword stuffing fall below it; encoded blobs and random characters lie above it. Longer texts
compress better, so the thresholds depend on length. Fixed-size chunks are also checked, because the
overall ratio can mask a low-quality section. The bands are wide enough for many languages, so text
padded with separators or decorative characters can pass them. Such text is detected because it
compresses much better than it does with punctuation and extra whitespace stripped. All metrics are
computed in a single pass, without a shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    Words,
    flatten_bytes,
    sizes_to_offsets,
    segment_positions,
    mark_duplicate_pairs,
    segment_sums,
)
from starloom.llm.execution import (
    Columns,
    text_or_empty,
    unpack_row,
    pack_row,
    with_computed_columns,
)

# (text size in bytes, min compression ratio, max compression ratio) for prose at zstd level 3.
PROSE_BANDS = (
    (64, 0.45, 1.30),
    (256, 0.38, 0.92),
    (1024, 0.31, 0.74),
    (4096, 0.26, 0.68),
    (16384, 0.22, 0.64),
    (65536, 0.18, 0.62),
)
SYMBOLS = b"#*$%&|<>"

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_METRICS_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, "
    "bare_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between `bands` on a log scale of length.

    A text's compression ratio must also be at least `least_percent_of_bare` percent of its ratio
    without punctuation and repeated whitespace. Set it to 0 to disable the rule for code and tables.
    """

    least_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    most_bad_chunk_percent: int = 30
    least_percent_of_bare: int = 92

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed for the given text sizes."""
        lengths, min_ratios, max_ratios = zip(*sorted(self.bands))
        interpolate = partial(np.interp, np.log(np.maximum(sizes, 1)), np.log(lengths))
        return interpolate(min_ratios), interpolate(max_ratios)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a `kept` flag and, for rejected texts, a `reason`.

    `base_failed` flags texts with too few words or too many words in repeated n-grams. Other texts
    are kept if the full text and enough of its chunks compress within their bands, and the text
    does not compress much better than it does without punctuation and extra whitespace.

    Rows are evaluated independently, so duplicates and null ids are preserved, and empty input
    gives empty output. A null text is treated as empty: its counts are 0, its ratios are null and
    it fails the minimum word count. Long texts are not truncated. Existing columns with the same
    name as a metric are replaced.
    """
    return with_computed_columns(
        docs, {"text": text_or_empty()}, partial(_evaluate_batch, rules), _METRICS_DDL
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return unpack_row(
        evaluate_quality(docs.select("text", pack_row()), rules).filter("kept")
    )


def _evaluate_batch(rules: QualityRules, batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    words = Words.of(batch["text"])
    n_repeat_words = _count_words_in_repeated_ngrams(words, rules.repeat_window)
    sizes = np.diff(offsets)
    ratio = _compute_compression_ratios(data, offsets[:-1], sizes, rules.level)
    stripped, stripped_offsets = _strip_punctuation_and_extra_spaces(data, offsets)
    stripped_ratio = _compute_compression_ratios(
        stripped, stripped_offsets[:-1], np.diff(stripped_offsets), rules.level
    )
    min_ratio, max_ratio = rules.band(sizes)
    n_chunks, n_repetitive, n_incompressible = _evaluate_chunks(data, offsets, rules)

    failures = {
        "few_words": words.counts < rules.least_words,
        "repeated_words": 100 * n_repeat_words
        > rules.most_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "bad_chunks": 100 * (n_repetitive + n_incompressible)
        > rules.most_bad_chunk_percent * n_chunks,
        "padded": 100 * ratio < rules.least_percent_of_bare * stripped_ratio,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    symbol_positions = np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["few_words"] | failures["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "compression_ratio": pa.array(ratio, mask=sizes == 0),
        "bare_ratio": pa.array(stripped_ratio, mask=np.diff(stripped_offsets) == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }


def _evaluate_chunks(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's chunks: in total, below the minimum ratio, and above the maximum ratio.

    The last chunk is aligned to the end of the text and overlaps the previous one, so that all
    chunks have the same size.
    """
    chunk_size = rules.chunk_bytes
    sizes = np.diff(offsets)
    n_chunks = np.where(sizes > chunk_size, -(-sizes // chunk_size), 0)
    starts = (
        np.repeat(offsets[:-1], n_chunks) + segment_positions(n_chunks) * chunk_size
    )
    starts = np.minimum(starts, np.repeat(offsets[1:], n_chunks) - chunk_size)
    ratios = _compute_compression_ratios(
        data, starts, np.full(len(starts), chunk_size), rules.level
    )
    min_ratio, max_ratio = rules.band(chunk_size)
    segment_offsets = sizes_to_offsets(n_chunks)
    return (
        n_chunks,
        segment_sums(ratios < min_ratio, segment_offsets),
        segment_sums(ratios > max_ratio, segment_offsets),
    )


def _strip_punctuation_and_extra_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove ASCII punctuation and any whitespace that does not directly follow a word."""
    data, offsets = _drop_bytes(data, offsets, _IS_PUNCTUATION[data])
    is_space = _IS_SPACE[data]
    after_space_or_start = np.insert(is_space, 0, True)
    after_space_or_start[offsets] = True
    return _drop_bytes(data, offsets, is_space & after_space_or_start[:-1])


def _drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return data[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _compute_compression_ratios(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level, write_content_size=False).compress
    view = data.data
    segments = zip(starts.tolist(), sizes.tolist())
    compressed_sizes = [
        len(compress(view[start : start + size])) for start, size in segments
    ]
    return np.array(compressed_sizes) / np.maximum(sizes, 1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = mark_duplicate_pairs(
        text_indices, lines.dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices[is_duplicate & is_nonblank], minlength=len(texts))


def _count_words_in_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    # N-grams truncated at the end of a text all differ in length, so they are never duplicates.
    is_duplicate = mark_duplicate_pairs(
        words.owner, words.window_ids(ngram_size), keep=False
    )
    positions = np.arange(len(is_duplicate))
    covered_end = np.maximum.accumulate(
        np.where(is_duplicate, positions + ngram_size, 0)
    )
    return words.total(positions < covered_end)
