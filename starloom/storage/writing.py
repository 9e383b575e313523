"""Shared Parquet write helpers, with defaults tuned for load jobs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.literals import create_literal_df
from starloom.session import scoped_settings

# Commit marker, written last to signal that a directory is complete.
FINISHED_MARKER = "_FINISHED"
WRITE_SETTINGS = {
    # Whole-stage codegen for validating wide records exceeds the JIT size limit and runs slowly.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task that writes only a few partitions keeps a writer open for each and skips the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # Song files are tiny. At Spark's default open cost, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
}
# Fact tables are mostly hex digests and IDs, which Snappy cannot compress but Zstandard halves.
TABLE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
# Cost scales with file count, so stop AQE from coalescing small partitions and leaving cores idle.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def write_parquet(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    overwrite: Literal["static", "dynamic"] | None = None,
    rows_per_file: int = 0,
) -> None:
    """Write a new directory, or overwrite all data (static) or the partitions in `df` (dynamic)."""
    writer = df.write.partitionBy(*partition_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if overwrite is not None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    with scoped_settings(df.sparkSession, WRITE_SETTINGS, unless_set=True):
        writer.parquet(location)


def write_nothing(spark: SparkSession, location: str) -> None:
    """Clear a directory with an empty partitioned overwrite, which produces no files."""
    writer = create_literal_df(spark, [], "value int, part int").write.partitionBy(
        "part"
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        location
    )
