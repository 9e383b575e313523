"""Test sketch statistics against theory and duplicate groups against a pairwise reference."""

from itertools import combinations

import numpy as np
import pytest

from starloom.llm import datasets, queries
from starloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from starloom.llm.sketching import SimilarityConfig, compute_fast_sketches
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    WORD_PATTERN,
    connected_components,
    replace_random_words,
    make_df,
    make_documents_df,
    generate_text,
)


def reference_duplicate_groups(texts, shingle_size):
    def get_shingles(text):
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    group_ids = connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in shingles
    ]


@pytest.mark.parametrize("size", [1, 10, 500])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    num_pairs, num_bins = 200, 128
    rng = np.random.default_rng(size)
    elements = rng.integers(1 << 63, size=(num_pairs, 3 * size), dtype=np.uint64)
    sets = np.vstack([elements[:, : 2 * size], elements[:, size:]])
    set_ids = np.repeat(np.arange(2 * num_pairs), 2 * size)
    sketches = compute_fast_sketches(sets.ravel(), set_ids, 2 * num_pairs, num_bins, 0)
    assert (sketches >> 32 < 2 * num_bins).all()
    estimates = (sketches[:num_pairs] == sketches[num_pairs:]).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert estimates.var() < 1.3 * (1 / 3) * (2 / 3) / num_bins
    assert (
        compute_fast_sketches(sets[0], np.zeros(2 * size, int), 1, num_bins, 0)
        == sketches[0]
    ).all()


def test_groups_near_threshold_match_pairwise_reference(spark):
    base = generate_text(1, 100)
    chain = [generate_text(2, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 4))
    boundary_texts = [
        " ".join(f"w{n}" for n in range(start, start + 10)) for start in (0, 1, 3)
    ]
    # Most of these match only the base text, which is rarely the pivot of their buckets.
    texts = [replace_random_words(base, n, 4 + n % 4) for n in range(150)] + [base]
    texts += (
        chain
        + boundary_texts
        + [f"{generate_text(3, 70)} {generate_text(100 + n, 25)}" for n in range(60)]
    )
    texts += [
        None,
        "",
        " \n",
        "One",
        "ONE\t",
        "Ä b",
        "ä b",
        "one two",
        *[generate_text(4, 50)] * 120,
    ]
    actual = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(actual, reference_duplicate_groups(dict(enumerate(texts)), 2))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 60_000)
    other_text = generate_text(2, 40)
    null_id_text = generate_text(3, 40)
    expected = [
        (1, long_text),
        (1, other_text),
        (7, None),
        (7, None),
        (8, " "),
        (None, null_id_text),
    ]
    duplicates = [
        (1, long_text),
        (2, replace_random_words(long_text, 1, 500)),
        (None, other_text),
        (None, null_id_text),
    ]
    ddl = "doc_id long, text string, key int, fingerprint int"
    deduplicated = drop_near_duplicates(
        make_df(spark, [(*row, 1, 2) for row in expected + duplicates], ddl)
    )
    assert_same_rows(deduplicated, [(*row, 1, 2) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


def test_report_matches_pairwise_reference(spark, sample_dir):
    texts = dict(
        datasets.documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.near_duplicate_texts(spark, sample_dir),
        reference_duplicate_groups(texts, 2),
    )
