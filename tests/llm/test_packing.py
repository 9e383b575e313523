"""Test the subset-sum solver against brute force and round-trip documents through packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from starloom.llm import datasets, queries
from starloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_chunks,
)
from starloom.llm.tokenizing import TOKEN_DTYPE
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, generate_text

PIECES_DDL = "doc_id long, start long, length long"


def count_pattern_tokens(pattern):
    return sum(length * count for length, count in pattern.items())


def collect_assembled_sequences(packed_df, pad_id, capacity, dtype="<u2"):
    sequences = assemble_sequences(packed_df, pad_id, capacity).collect()
    return {
        row.sequence_id: np.frombuffer(row.ids, dtype).tolist() for row in sequences
    }


def get_validated_sequence_sizes(chunks):
    """Return token counts per sequence, asserting that sequence IDs and offsets are contiguous."""
    sizes = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    return sizes


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    histogram = {n: rng.randrange(6) for n in rng.sample(range(3, 40), 4)}
    capacity = rng.randrange(100)
    candidates = product(*(range(n + 1) for n in histogram.values()))
    sums = (count_pattern_tokens(dict(zip(histogram, counts))) for counts in candidates)
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram)
    assert count_pattern_tokens(solution) == max(
        total for total in sums if total <= capacity
    )


def test_patterns_cover_large_histogram_with_low_slack():
    histogram = {length: 10**9 // (length + 50) for length in range(1, 1025)}
    packed_counts, num_sequences = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, 1024):
        assert count_pattern_tokens(pattern) <= 1024
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
        num_sequences += repeats
    assert packed_counts == Counter(histogram)
    assert count_pattern_tokens(histogram) > 0.9999 * 1024 * num_sequences


def test_packing_round_trips_every_document(spark, word_tokenizer):
    rows = [(n, generate_text(n, n % 30)) for n in range(200)]
    rows += [(None, "no id"), (300, None), (301, generate_text(1, 9000))]
    packed_df = pack_chunks(
        chunk_documents(make_df(spark, rows), "word_bpe_49k.json", 2, 96), 96
    )
    chunks = packed_df.collect()
    reconstructed = defaultdict(list)
    sequences = collect_assembled_sequences(packed_df, 7, 96)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert reconstructed == {
        doc_id: [*word_tokenizer.encode(text or "").ids, 2] for doc_id, text in rows
    }
    sizes = get_validated_sequence_sizes(chunks)
    assert max(sizes.values()) == 96 and sizes.total() > 0.99 * 96 * (len(sizes) - 1)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, n, np.ones(n, TOKEN_DTYPE).tobytes()) for n in (3, 4)]
    ddl = "sequence_id long, offset long, doc_id long, length long, ids binary"
    actual = collect_assembled_sequences(make_df(spark, rows, ddl), 300, 6, TOKEN_DTYPE)
    assert actual == {3: [1, 1, 1, 300, 300, 300], 4: [1, 1, 1, 1]}


def test_duplicate_chunks_get_separate_slots_and_preserve_columns(spark):
    rows = [(1, 0, 3, "mine", "old")] * 90 + [
        (n, 0, 7, "mine", "old") for n in range(2, 32)
    ]
    ddl = f"{PIECES_DDL}, piece string, offset string"
    packed_df = pack_chunks(make_df(spark, rows, ddl), 10)
    assert (
        sorted(get_validated_sequence_sizes(packed_df.collect()).values())
        == [9] * 20 + [10] * 30
    )
    assert_same_rows(
        packed_df.select("doc_id", "start", "length", "piece"),
        [row[:4] for row in rows],
    )
    assert_same_rows(pack_chunks(make_df(spark, rows[::-1], ddl, 5), 10), packed_df)


def test_token_ids_use_32_bits_when_needed(spark):
    (chunk,) = chunk_documents(
        make_df(spark, [(1, "")]), "word_bpe_49k.json", 70_000
    ).collect()
    assert np.frombuffer(chunk.ids, TOKEN_DTYPE).tolist() == [70_000]


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(make_df(spark, [(1, 0, 11)], PIECES_DDL), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            chunk_documents(make_df(spark, []), "word_bpe_49k.json", 2)
        ).collect()
        == []
    )


def test_report_covers_reference_token_ids(spark, sample_dir, word_tokenizer):
    docs = datasets.documents(spark, sample_dir).collect()
    ids = {doc.doc_id: [*word_tokenizer.encode(doc.text).ids, 2] for doc in docs}
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        chunk_tokens = np.array(
            ids[chunk.doc_id][chunk.start :][: chunk.length], TOKEN_DTYPE
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(ids[chunk.doc_id]),
        )
    sizes = get_validated_sequence_sizes(chunks)
    assert sizes.total() == sum(map(len, ids.values()))
    assert len(sizes) <= sizes.total() // 4096 + 2
