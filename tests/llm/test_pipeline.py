"""Test that each pipeline stage's output carries into the next. The email address is synthetic."""

from collections import Counter

import numpy as np

import corpus_pipeline
from starloom.storage.scratch import materialize
from tests.llm.corpus import replace_random_words, make_df, generate_text

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_filter_mask_mix_and_pack(spark, word_tokenizer):
    clean = {n: generate_text(n, 200) for n in range(30)} | {
        None: generate_text(99, 200)
    }
    texts = clean | {
        40: None,
        41: "spam " * 100,
        42: clean[1],
        43: replace_random_words(clean[2], 0, 2),
    }
    texts[44] = f"{generate_text(44, 200)} ann@example.org"
    sources = ["a", "b", None]
    rows = [
        (n, text, None, sources[(n or 0) % 3], len(text or ""), 7)
        for n, text in texts.items()
    ]
    docs = make_df(spark, rows + rows[:1], f"{DDL}, shard int")
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()

    assert Counter(row.doc_id for row in outputs["quality_rules"]) == Counter(
        [*clean, 0, 42, 43, 44]
    )
    assert Counter(row.doc_id for row in outputs["near_duplicates"]) == Counter(
        [*clean, 44]
    )
    masked = clean | {44: f"{generate_text(44, 200)} [EMAIL]"}
    assert {row.doc_id: row.text for row in outputs["personal_data"]} == masked
    assert all(
        (row.n_chars, row.shard) == (len(row.text), 7) for row in outputs["source_mix"]
    )
    assert abs(len(outputs["source_mix"]) - 1.5 * len(masked)) <= 2
    packed = Counter(tuple(np.frombuffer(row.ids, "<u2")) for row in outputs["packing"])
    mixed = [row.text for row in outputs["source_mix"]]
    assert packed == Counter((*word_tokenizer.encode(text).ids, 2) for text in mixed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, [], DDL).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
