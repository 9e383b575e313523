"""Test toxicity features against hand-computed values and the classifier on held-out data.

The example texts are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import datasets, queries
from starloom.llm.toxicity import TrainingConfig, train_toxicity
from starloom.llm.toxicity_features import Lexicon, extract_dense_features
from tests.llm.corpus import collect_by_id, make_df, make_documents_df, generate_text

LABELS_DDL = "doc_id long, toxic int"


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    texts = ["YOU are an 1d!ot!!", "idiot", "a b c d e f g you", "", "grumpkins ahead"]
    lexicon = Lexicon(pa.array(["grum*"]), np.array([[0.0, 9.0]]))
    features = extract_dense_features(pa.array(texts), lexicon, np.ones(5, int))
    assert features["insult_density"].tolist() == [0.25, 1, 0, 0, 0]
    assert features["addressed_hit_density"].tolist() == [0.25, 0, 0, 0, 0]
    assert features["obfuscated_hit_density"].tolist() == [0.25, 0, 0, 0, 0]
    assert features["capitals_rate"].tolist() == [0.25, 0, 0, 0, 0]
    assert features["exclamation_rate"].tolist() == [0.75, 0, 0, 0, 0]
    assert features["word_density_8"].tolist() == [0.25, 1, 0, 0, 0]
    assert features["stem4_density_8"].tolist() == [0.25, 1, 0, 0, 0.5]
    same_fold_features = extract_dense_features(
        pa.array(texts), lexicon, np.zeros(5, int)
    )
    assert same_fold_features["stem4_density_8"].tolist() == [0.25, 1, 0, 0, 0]


def test_learns_out_of_lexicon_insults_from_bounded_sample(spark):
    texts = [
        generate_text(n, 40) + f" zorbl{'aeiou'[n % 5]}" * (n % 4 == 0)
        for n in range(500)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    config = TrainingConfig(most_labels=300, trees=5)
    model = train_toxicity(
        make_documents_df(spark, texts), make_df(spark, labels, LABELS_DDL), config
    )
    rows = [*enumerate(texts)][400:] + [
        (None, None),
        (1, ""),
        (1, ""),
        (2, generate_text(1, 3000) * 120),
    ]
    ddl = "doc_id long, text string, features int, probability int, score int"
    scored = model.score(
        make_df(spark, [(*row, 1, 2, 3) for row in rows], ddl)
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1 and (row.features, row.probability) == (1, 2)
        assert (row.score >= 0.3) == ("zorbl" in (row.text or ""))
    assert model.score(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["a", None])
    scored = train_toxicity(docs, make_df(spark, labels, LABELS_DDL)).score(docs)
    assert [row.score for row in scored.collect()] == [score, score]


def test_small_uninformative_training_set_gives_constant_score(spark):
    docs = make_documents_df(spark, [None, *"abcde"])
    labels = make_df(spark, [(n, n % 2) for n in range(6)], LABELS_DDL)
    model = train_toxicity(docs, labels, TrainingConfig(trees=2))
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == 6 and len(set(scores)) == 1 and 0 <= scores[0] <= 1


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    report = collect_by_id(queries.toxicity_scores(spark, large_dir))
    labels = datasets.labels(spark, large_dir).collect()
    held_out = [row for row in labels if report[row.doc_id].held_out]
    y_true = np.array([row.toxic for row in held_out])
    y_score, y_pred = np.array([report[row.doc_id][2:] for row in held_out]).T
    assert 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.95
    assert ((y_score - y_true) ** 2).mean() < 0.01
