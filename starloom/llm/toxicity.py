"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

The labelled texts are split into folds and used to learn a lexicon. Each text's lexicon features
are computed out of fold to avoid target leakage, so they behave as they will on unseen texts. The
trees are fitted on all folds but one, which is held out to calibrate their output as a probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import matrix_to_list_array
from starloom.llm.execution import (
    Columns,
    fingerprint,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
    with_computed_columns,
)
from starloom.llm.toxicity_features import (
    EVIDENCE_THRESHOLDS,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from starloom.operators.literals import create_literal_df
from starloom.storage.scratch import ScratchDirectory

_FOLDS = 5
# A term's evidence compares two hypotheses: its texts are toxic at this rate, or at the base rate.
_TOXIC_TERM_RATE = 0.95
_EXAMPLES_PER_TASK = 20_000
# Densities are zero in most texts, so many quantile bins are needed to resolve the nonzero values.
_BINS = 256
_MIN_INSTANCES_PER_NODE = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. Training uses a hash-based sample of at most `most_labels` ids."""

    most_labels: int = 500_000
    lexicon_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without examples of both classes it has no trees and predicts `base_rate`."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that `text` is toxic, in one pass without a shuffle.

        Null text is treated as empty, and long text is not truncated. Rows are scored
        independently, so duplicate rows and null ids are preserved, and empty input gives empty
        output. An existing `score` column is replaced; other columns are preserved.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        texts = docs.select(pack_row(), _valid_utf8_text(), F.lit(_FOLDS).alias("fold"))
        predictions = _with_tree_probability(
            _with_features(texts, self.lexicon), self.trees
        )
        return unpack_row(self.calibration.transform(predictions), "score")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

    Labels that are null or have no matching document are ignored. Identical texts are deduplicated
    into one example, which is toxic if any of its labels is.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        examples = checkpoint_to_scratch(
            _build_training_examples(docs, labels, config), scratch
        )
        count_rows = examples.groupBy("fold", "toxic").count().collect()
        counts = {(fold, toxic): n for fold, toxic, n in count_rows}
        total = sum(counts.values())
        base_rate = sum(n for (_, toxic), n in counts.items() if toxic) / max(total, 1)
        if {toxic for fold, toxic in counts if fold} != {0, 1}:
            return ToxicityModel(base_rate)

        learned_lexicon = _learn_lexicon(examples, base_rate, config.lexicon_terms)
        lexicon = docs.sparkSession.sparkContext.broadcast(learned_lexicon)
        featurized = checkpoint_to_scratch(
            _with_features(examples, lexicon).drop("text"), scratch
        )
        # Split points come from a sample, so use a deterministic row order for reproducibility.
        num_partitions = total // _EXAMPLES_PER_TASK + 1
        partitioned = featurized.repartitionById(
            num_partitions, F.pmod(F.hash("fingerprint"), F.lit(num_partitions))
        )
        classifier = GBTClassifier(
            labelCol="toxic",
            maxIter=config.trees,
            maxDepth=config.depth,
            maxBins=_BINS,
            minInstancesPerNode=_MIN_INSTANCES_PER_NODE,
            seed=config.seed,
        )
        gbt_model = classifier.fit(
            partitioned.filter("fold > 0").sortWithinPartitions("fingerprint")
        )
        return ToxicityModel(
            base_rate,
            lexicon,
            gbt_model,
            _fit_calibrator(featurized.filter("fold = 0"), gbt_model),
        )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), F.lit(1 << 40)) / (
        1 << 40
    )
    sample = doc_labels.filter(sample_key * doc_labels.count() < config.most_labels)
    sample = sample.orderBy(sample_key, "doc_id").limit(config.most_labels)

    labelled = docs.select("doc_id", _valid_utf8_text()).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = labelled.groupBy(
        fingerprint(F.col("text")).alias("fingerprint")
    ).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    fold = F.pmod(F.xxhash64(F.lit(config.seed), "fingerprint"), F.lit(_FOLDS))
    return deduplicated.withColumn("fold", fold)


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Select the words and stems most indicative of toxicity, ranked by log-likelihood ratio."""
    doc_terms = with_computed_columns(
        examples, {"text": F.col("text")}, distinct_terms, "terms array<string>"
    )
    term_rate = max(_TOXIC_TERM_RATE, (1 + base_rate) / 2)
    toxic_llr = math.log(term_rate / base_rate)
    clean_llr = math.log((1 - term_rate) / (1 - base_rate))
    # Use integer thousandths so that the sums do not depend on aggregation order.
    scaled_llr = F.when(F.col("toxic") == 1, round(1000 * toxic_llr)).otherwise(
        round(1000 * clean_llr)
    )
    term_llrs = doc_terms.select(
        "fold", scaled_llr.alias("vote"), F.explode_outer("terms").alias("term")
    )

    evidence_cols = [f"without_{fold}" for fold in range(_FOLDS + 1)]
    out_of_fold_sums = (
        F.expr(f"sum(IF(fold = {fold}, 0, vote)) / 1000 AS {name}")
        for fold, name in enumerate(evidence_cols)
    )
    term_evidence = (
        term_llrs.groupBy("term")
        .agg(*out_of_fold_sums)
        .withColumn("best", F.greatest(*evidence_cols))
    )
    candidates = term_evidence.dropna().filter(F.col("best") >= EVIDENCE_THRESHOLDS[0])
    top_terms = candidates.orderBy(F.desc("best"), "term").limit(max_terms).toArrow()
    evidence = np.column_stack([top_terms[name].to_numpy() for name in evidence_cols])
    return Lexicon(top_terms["term"].combine_chunks(), evidence)


def _with_features(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    inputs = {name: F.col(name) for name in ("text", "fold")}
    featurized = with_computed_columns(
        texts,
        inputs,
        partial(_compute_batch_features, lexicon),
        "features array<double>",
    )
    return featurized.withColumn("features", array_to_vector(F.col("features")))


def _compute_batch_features(lexicon: Broadcast, batch: pa.RecordBatch) -> Columns:
    features = extract_dense_features(
        batch["text"], lexicon.value, batch["fold"].to_numpy()
    )
    return {"features": matrix_to_list_array(np.column_stack(list(features.values())))}


def _with_tree_probability(
    df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "output", vector_to_array(F.col("probability"))[1]
    )


def _fit_calibrator(
    holdout: DataFrame, gbt_model: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit an isotonic regression to the model's output on the held-out fold.

    Two added endpoints keep the curve increasing even if the fold is empty or has only one class.
    """
    endpoints = create_literal_df(
        holdout.sparkSession, [(0.0, 0), (1.0, 1)], "output double, toxic int"
    )
    predictions = (
        _with_tree_probability(holdout, gbt_model)
        .select("output", "toxic")
        .union(endpoints)
    )
    # Most clean texts fall into the same leaves and share one output, so aggregate before the sort.
    aggregated = predictions.groupBy("output").agg(
        F.avg("toxic").alias("label"), F.count("*").alias("n")
    )
    calibrator = IsotonicRegression(
        featuresCol="output", weightCol="n", predictionCol="score"
    )
    return calibrator.fit(aggregated)
