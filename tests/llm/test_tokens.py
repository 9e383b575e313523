"""Test compiled token counting and cached encoding against the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm import datasets, queries, token_counts, transducers
from starloom.llm.token_counts import TokenCounter, count_tokens
from starloom.llm.tokenizing import TOKEN_DTYPE, Encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, generate_text

TEXT_FRAGMENTS = [
    *"'''stmdrvelSAx019.,-=!   \n\t\r\0\x1c\x85\xa0\u3000\u0301\u030c",
    *"JΣİé×÷ßДŉ中²😀\U00011f04",
    *["'re", "'ll", "the", "ing", "<|endoftext|>", "<|startoftext|>", "<|endof"],
]


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


def reference_token_ids(tokenizer, texts):
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def assert_counts_match(tokenizer, texts):
    counts = TokenCounter(tokenizer.to_str()).count([text.encode() for text in texts])
    expected_counts = map(len, reference_token_ids(tokenizer, texts))
    mismatches = [
        text
        for text, count, expected in zip(texts, counts, expected_counts)
        if count != expected
    ]
    assert not mismatches, repr(min(mismatches, key=len))


@pytest.mark.parametrize("chunks", [0, 1, 2, 7, 100])
def test_prefix_scan_matches_sequential_state_transitions(chunks):
    transitions = np.random.default_rng(chunks).integers(5, size=(chunks, 5))
    states = [0]
    for row in transitions:
        states.append(row[states[-1]])
    assert transducers.compute_chunk_start_states(transitions).tolist() == states[:-1]


def test_counts_contractions_whitespace_unicode_and_special_tokens(
    byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 5000)
    assert_counts_match(byte_tokenizer, generate_edge_case_texts(20_000))


def test_counts_concatenated_tokens(byte_tokenizer):
    rng = random.Random(0)
    samples = (rng.sample(range(50_000), 4) for _ in range(4000))
    texts = [byte_tokenizer.decode(ids).replace(" ", "") for ids in samples]
    assert_counts_match(byte_tokenizer, texts)


def test_counts_pretokens_spanning_chunks_across_transition_table_resets(
    byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(transducers, "_MOST_TRANSITIONS", 20_000)
    units = ("a", "-", "ab", "\n", "中")
    texts = [
        prefix + unit * n
        for prefix in ("", "x", " ")
        for unit in units
        for n in (256, 1001)
    ]
    texts += [generate_text(1, 2000).replace(" ", ""), "x" + "a" * 200_000]
    assert_counts_match(byte_tokenizer, texts)


def test_edge_case_rows_are_counted_independently(spark, byte_tokenizer):
    long_text = generate_text(1, 3000) * 120
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, long_text, "x"),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, n_tokens string")
    expected = [
        (None, 0),
        (1, 0),
        (2, 2),
        (2, 2),
        (3, len(byte_tokenizer.encode(long_text))),
    ]
    assert_same_rows(count_tokens(docs, "byte_bpe_50k.json").drop("text"), expected)
    assert count_tokens(make_df(spark, []), "byte_bpe_50k.json").collect() == []


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_df(spark, []), "word_bpe_49k.json")


def test_report_matches_reference_tokenizer(spark, sample_dir, byte_tokenizer):
    docs = datasets.documents(spark, sample_dir).collect()
    counts = map(len, reference_token_ids(byte_tokenizer, [doc.text for doc in docs]))
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 512) for doc, n in zip(docs, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer", "unsplittable"])
def test_cached_encoding_matches_reference_token_ids(request, name):
    tokenizer = request.getfixturevalue(name)
    encoder = Encoder(tokenizer.to_str())
    texts = generate_edge_case_texts(5000)
    texts += [
        f"x{chr(codepoint)}. {chr(codepoint)}y\n{chr(codepoint)}!"
        for codepoint in range(0x600)
    ]
    for batch in ([], [""], ["a"], ["a "], texts, texts[::-1]):
        encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        actual = [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded]
        assert actual == reference_token_ids(tokenizer, batch)


@pytest.fixture
def unsplittable(byte_tokenizer):
    """Return a tokenizer that adds a prefix space, so splitting a text would add tokens."""
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer
