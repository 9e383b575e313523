"""Test suffix-array substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from starloom.llm import datasets, queries, substrings
from starloom.llm.multikey import common_prefix_lengths, argsort_strings
from starloom.llm.substrings import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    make_df,
    make_documents_df,
    generate_text,
)


def reference_removal(texts, window):
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removed_mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference_removal(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_substrings(make_documents_df(spark, texts), window, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(reference_removal(texts, window)):
        assert [tuple(span) for span in actual[doc_id].removed] == spans, doc_id
        assert actual[doc_id].kept_bytes == kept_bytes


@pytest.mark.parametrize("rows", [0, 1, 2, 3000])
def test_multikey_quicksort_order_and_common_prefix_lengths(rows):
    strings = (np.random.default_rng(rows).random((rows, 24)) < 0.05).astype(
        np.uint8
    ) * 200
    ordered = strings[argsort_strings(strings)]
    assert list(map(bytes, ordered)) == sorted(map(bytes, strings))
    for row, previous, prefix_len in zip(
        ordered[1:], ordered, common_prefix_lengths(ordered)[1:]
    ):
        assert (row[:prefix_len] == previous[:prefix_len]).all()
        assert prefix_len == 24 or row[prefix_len] > previous[prefix_len]


@pytest.mark.parametrize("window", [8, 21])
def test_removes_dense_overlapping_repeats(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\0é", [6, 3, 1], k=rng.randrange(300)))
        for _ in range(200)
    ]
    assert_matches_reference_removal(spark, texts, window, bucket_bytes=2000)


def test_handles_duplicates_character_runs_and_multi_segment_texts(spark):
    base = generate_text(1, 400)
    window_sized = "".join(map(chr, range(0x100, 0x132)))
    texts = [
        None,
        "",
        "short",
        base,
        base,
        replace_random_words(base, 1, 9),
        window_sized,
        window_sized,
        window_sized[1:] + "x",
    ]
    texts += [
        "a" * 99,
        "a" * 300_000,
        "xy " * 500,
        base[:700],
        base[700:],
        generate_text(2, 40_000) * 2,
    ]
    assert_matches_reference_removal(spark, texts, 100)


@pytest.mark.parametrize("most_direct", [1000, 10])
def test_frequent_passage_is_deduplicated_across_buckets(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(substrings, "_MOST_DIRECT_BUCKETS", most_direct)
    passage = generate_text(7, 30)[:104]
    texts = [
        f"{generate_text(n, n % 3)}{passage}{generate_text(-n, n % 4)}"
        for n in range(600)
    ]
    assert_matches_reference_removal(spark, texts, 100, bucket_bytes=1500)


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (5, text),
        (5, text),
        (5, other_text),
        (None, text),
        (-3, other_text),
        (9, None),
    ]
    ddl = "doc_id long, text string, doc int, spans int, removed int"
    actual = remove_repeated_substrings(
        make_df(spark, [(*row, 1, 2, 3) for row in rows], ddl)
    )
    expected = [(5, text), (5, text), (5, ""), (None, ""), (-3, other_text), (9, "")]
    assert_same_rows(
        actual.selectExpr("doc_id", "string(kept_bytes)", "doc", "spans"),
        [(*row, 1, 2) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_df(spark, [])).collect() == []


def test_report_matches_sliding_window_reference(spark, sample_dir):
    docs = datasets.documents(spark, sample_dir).orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, reference_removal([doc.text for doc in docs], 100)
        )
        for size in [len(doc.text.encode())]
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
