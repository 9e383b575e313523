"""Report queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import unique_row_id
from starloom.llm import datasets
from starloom.llm.embeddings import ProjectionSearch, group_similar_embeddings
from starloom.llm.execution import text_or_empty
from starloom.llm.mixing import (
    MixPlan,
    sample_mix,
    plan_mix,
    repeating_weights,
    word_count,
)
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.packing import chunk_documents, pack_chunks
from starloom.llm.personal_data import ENTITY_PATTERNS, TERM_KIND, find_personal_data
from starloom.llm.quality import evaluate_quality
from starloom.llm.sketching import SimilarityConfig
from starloom.llm.substrings import remove_repeated_substrings
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import train_toxicity
from starloom.operators.literals import create_literal_df
from starloom.storage.scratch import materialize

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3


def standard_mix(docs: DataFrame, size: Column | None = None) -> MixPlan:
    """Plan a mix with source weights cycling 5, 2, 1, a 150% word budget and at most two epochs."""
    return plan_mix(
        docs, repeating_weights(5, 2, 1), scale=1.5, most_epochs=2, size=size
    )


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into token chunks for packing into training sequences."""
    return chunk_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and compression metrics and whether it passes the filters."""
    return evaluate_quality(_read_texts(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples per document, with its source's target."""
    docs = datasets.documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size"), unique_row_id().alias("line")
    )
    docs = materialize(docs)
    plan = standard_mix(docs, F.col("size"))
    sampled_sizes = (
        sample_mix(docs, plan).groupBy("line").agg(F.sum("size").alias("taken"))
    )
    targets = create_literal_df(
        spark,
        [(quota.source, quota.size, quota.target) for quota in plan.quotas],
        "name string, source_size long, target double",
    )
    report = docs.join(sampled_sizes, "line", "left").join(
        F.broadcast(targets), F.expr("source <=> name")
    )
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals from deduplicating 100-byte substrings, keeping the first."""
    return remove_repeated_substrings(
        _read_texts(spark, data_dir), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches and group at a cosine similarity threshold of 0.95."""
    return group_similar_embeddings(
        datasets.embeddings(spark, data_dir), ProjectionSearch(threshold=0.95)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_chunks(
        standard_pieces(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds `TOKEN_LIMIT`."""
    return count_tokens(_read_texts(spark, data_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's entity counts by kind, entity span hash, and all spans to redact."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return (
            f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        )

    entities_sql = f"filter(spans, s -> s.kind <> '{TERM_KIND}')"
    return find_personal_data(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_spans_sql, ENTITY_PATTERNS),
        f"sha2({format_spans_sql(entities_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the ids for evaluation."""
    is_held_out = F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)")
    docs = _read_texts(spark, data_dir)
    model = train_toxicity(docs, datasets.labels(spark, data_dir).filter(~is_held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 80% Jaccard similarity of word bigrams."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.documents(spark, data_dir).select("doc_id", "text")
