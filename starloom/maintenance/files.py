"""File maintenance: small-file compaction and listener data erasure.

Both jobs rewrite only the affected partitions. An interrupted job can be rerun to completion
without losing or duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_digits
from starloom.operators.joins import salted_join
from starloom.operators.literals import create_literal_df
from starloom.plans.events import filter_listener_events
from starloom.storage.lake import Lake
from starloom.storage.rewriting import FILE, FOLDER, POSITION, PartitionRewriter
from starloom.storage.scratch import ScratchDirectory

TABLES_WITH_LISTENERS = ("songplays", "users")


def compact(spark: SparkSession, location: str, rows_per_file: int) -> None:
    """Compact each partition of a Parquet table to at most twice its minimum file count.

    No file exceeds `rows_per_file` rows afterwards. Supports any partitioning scheme, including
    unpartitioned tables, and preserves the columns, directory layout and marker files.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    rewriter = PartitionRewriter(spark, location)
    if (df := rewriter.open()) is None:
        return
    file_row_counts = df.groupBy(FOLDER, FILE).count()
    partition_stats = file_row_counts.groupBy(FOLDER).agg(
        F.expr(f"ceil(sum(count) / {rows_per_file}) AS needed"),
        F.expr("count(*) AS files"),
        F.expr("max(count) AS fullest"),
    )
    to_compact = partition_stats.filter(
        f"files >= 2 * needed OR fullest > {rows_per_file}"
    )
    target_file_counts = dict(to_compact.select(FOLDER, "needed").collect())

    bucket_counts = create_literal_df(
        spark, target_file_counts.items(), f"{FOLDER} string, _shares long"
    )
    affected = salted_join(df, bucket_counts, [FOLDER])
    # Hash on source file and row position so that even identical rows are distributed evenly.
    bucket = F.pmod(F.xxhash64(FILE, POSITION), "_shares")
    repartitioned = affected.repartition(
        max(sum(target_file_counts.values()), 1), FOLDER, bucket
    ).drop("_shares")
    rewriter.rewrite(repartitioned, target_file_counts, rows_per_file)


def get_closed_accounts(log: DataFrame) -> DataFrame:
    """Return the `user_id` of each listener who has ever cancelled."""
    return (
        filter_listener_events(log.filter("page = 'Cancel'"))
        .select("user_id")
        .distinct()
    )


def erase_listeners(
    lake: Lake, listeners: DataFrame, tables: Sequence[str] = TABLES_WITH_LISTENERS
) -> None:
    """Delete all rows from the lake's files whose `user_id` is in `listeners`, of any size.

    Ids are compared numerically so that ids with leading zeros still match.
    """
    with ScratchDirectory(lake.spark) as scratch:
        ids = listeners.select(F.col("user_id").cast("long").alias("_listener"))
        ids_to_erase = scratch.materialize(ids.distinct())
        for table_name in tables:
            rewriter = PartitionRewriter(lake.spark, lake.location(table_name))
            if (df := rewriter.open()) is None:
                continue
            df = df.withColumn("_listener", parse_digits("user_id"))
            partition_listeners = df.select(FOLDER, "_listener").distinct()
            matches = partition_listeners.join(ids_to_erase, "_listener", "left_semi")
            partition_dirs = [
                path for (path,) in matches.select(FOLDER).distinct().collect()
            ]
            affected = df.filter(F.col(FOLDER).isin(partition_dirs))
            retained = salted_join(
                affected, ids_to_erase, ["_listener"], "left_anti"
            ).drop("_listener")
            rewriter.rewrite(retained.hint("rebalance", FOLDER), partition_dirs)
