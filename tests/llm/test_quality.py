"""Test word statistics against a Python reference, and filtering by compression ratio."""

import base64
import random
import re
import string
from collections import Counter

import zstandard

from starloom.llm import datasets, queries
from starloom.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_by_id,
    get_executed_plan,
    make_df,
    make_documents_df,
    generate_text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def generate_gibberish(seed, num_words):
    """Generate deliberately unreadable test text from Base85-encoded random bytes."""
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(num_words)
    )


def test_word_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "#<", " ", " ", "\n", "\r\n", "\x0b", "\xa0", "\0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)]
    texts += [None, "", " \n \n", "x " * 8, "x " * 9, generate_text(1, 2000) * 150]
    actual = evaluate_quality(make_documents_df(spark, texts)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_same_rows(
        actual,
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_report_matches_reference_and_keeps_high_quality_documents(spark, sample_dir):
    report = collect_by_id(queries.compression_quality(spark, sample_dir))
    for doc in datasets.documents(spark, sample_dir).collect():
        assert tuple(
            report[doc.doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == reference_metrics(doc.text)
    high_quality = datasets.labels(spark, sample_dir).filter("quality = 1").collect()
    assert all(
        report[row.doc_id].kept != report[row.doc_id].base_failed
        for row in high_quality
    )


def test_each_rule_reports_its_rejection_reason(spark):
    templated_text = " ".join(f"the next entry of this list is {n}" for n in range(300))
    expected = {
        generate_text(1, 30): None,
        generate_text(2, 30_000): None,
        generate_text(3, 10): "few_words",
        generate_text(4, 40) + " " + generate_text(4, 40): "repeated_words",
        templated_text: "repetitive",
        generate_gibberish(1, 200): "incompressible",
        f"{generate_text(5, 900)} {generate_gibberish(2, 150)} {templated_text[:3000]}": "bad_chunks",
    }
    evaluated = evaluate_quality(make_documents_df(spark, list(expected))).collect()
    assert {row.text: row.reason for row in evaluated} == expected
    assert all(row.kept == (row.reason is None) for row in evaluated)


def test_rejects_padding_within_ratio_bounds_but_keeps_normal_punctuation(spark):
    words = generate_text(1, 300).split()
    sentences = " ".join(word + ",.   "[i % 5].strip() for i, word in enumerate(words))
    # Synthetic padding: a pipe-delimited menu and words with decorative suffixes.
    expected = {
        sentences: None,
        " | ".join(words): "padded",
        "~~~ ".join(words): "padded",
    }
    docs = make_documents_df(spark, list(expected))
    assert {
        row.text: row.reason for row in evaluate_quality(docs).collect()
    } == expected
    assert drop_low_quality(docs, QualityRules(least_percent_of_bare=0)).count() == 3


def test_bare_ratio_matches_reference_regardless_of_adjacent_rows(spark):
    rng = random.Random(2)
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress

    def reference_ratio(text):
        unpunctuated = text.encode().translate(None, string.punctuation.encode())
        normalised = b"".join(re.findall(rb"\S+\s?", unpunctuated))
        return len(compress(normalised)) / len(normalised) if normalised else None

    texts = ["".join(rng.choices("aé|. \n", k=rng.randrange(12))) for _ in range(200)]
    actual = evaluate_quality(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.bare_ratio for row in actual} == dict(
        enumerate(map(reference_ratio, texts))
    )


def test_compression_ratio_bounds_decrease_with_length():
    (short_min, long_min), (short_max, long_max) = QualityRules().band([100, 50_000])
    assert long_min < short_min and long_max < short_max


def test_rows_and_columns_pass_through_without_shuffle(spark):
    valid_row = (None, generate_text(1, 50), "mine", 1, 2)
    ddl = "doc_id long, text string, kept string, measures int, `row.x` int"
    docs = make_df(spark, [valid_row, valid_row, (1, None, "mine", 1, 2)], ddl)
    assert_same_rows(drop_low_quality(docs), [valid_row, valid_row])
    evaluated = evaluate_quality(docs)
    assert_same_rows(
        evaluated.select("kept", "measures"), [(True, 1), (True, 1), (False, 1)]
    )
    assert evaluated.filter("text IS NULL").first().compression_ratio is None
    assert "Exchange" not in get_executed_plan(
        evaluate_quality(spark.range(3).selectExpr("'a' AS text"))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_df(spark, [])).collect() == []
