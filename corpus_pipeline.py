"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import datasets
from starloom.llm.execution import checkpoint_to_scratch
from starloom.llm.mixing import sample_mix
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import pack_chunks
from starloom.llm.personal_data import sanitise
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import SEQUENCE_TOKENS, standard_mix, standard_pieces
from starloom.llm.sketching import SimilarityConfig
from starloom.storage.scratch import ScratchDirectory


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the first of each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute `n_chars`."""
    return sanitise(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice produces two rows."""
    nested_docs = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return sample_mix(nested_docs, standard_mix(docs)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, returning each chunk's token ids, sequence and offset."""
    return pack_chunks(standard_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = datasets.documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), scratch)
        return checkpoint_to_scratch(
            final_stage(spark, docs, sf_dir), ScratchDirectory(spark)
        )
