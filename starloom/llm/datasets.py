"""Readers for the corpus datasets, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human annotations for a subset of documents: doc_id, quality and toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: vec_id, embedding and label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns: conv_id, turn, role and text."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
