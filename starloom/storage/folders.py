"""Read and write tables with many small partitions on a mounted file system.

Spark's writer spends tens of milliseconds per partition directory, mostly spawning a process to
set each file's permissions, and then commits the directories sequentially. Here Spark only shuffles
and sorts by partition key, and each task writes its partitions with Arrow, using the same layout.

Spark's reader lists a directory's children in a single task, collects all paths on the driver and
creates a task for every few files. Here paths are rows, repartitioned at each directory level.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from starloom.schema import quoted
from starloom.session import get_shuffle_partitions
from starloom.storage.writing import FINISHED_MARKER

# Characters that Spark percent-encodes in partition directory names.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# Placeholder for null and empty values in partition directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker, checksum and in-progress files.
_IGNORED_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
# Files above this size are split across tasks by row group.
_SMALL_FILE_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22
_BATCH_FILES = 500


def write_small_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str]
) -> None:
    """Write a partitioned table to the new directory `root`, on a mount shared by all executors.

    Each task atomically writes one file per partition, named after the task, so retries are
    idempotent. A failed job leaves partial output. Partition values must not contain NUL.
    """
    job_id = uuid.uuid4()

    def escape(text: str) -> str:
        return re.sub(
            ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
        )

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            keys = pc.run_end_encode(batch.column(0))
            data = batch.remove_column(0)
            bounds = pairwise([0, *keys.run_ends.to_pylist()])
            for key, (start, end) in zip(keys.values.to_pylist(), bounds):
                yield key, data.slice(start, end - start)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():05d}-{job_id}.snappy.parquet"
        for key, chunks in groupby(split_by_key(batches), lambda item: item[0]):
            values = zip(partition_by, key.split("\0"))
            segments = (
                f"{escape(column)}={escape(value) or HIVE_DEFAULT_PARTITION}"
                for column, value in values
            )
            directory = os.path.join(root, *segments)
            os.makedirs(directory, exist_ok=True)
            temp_path, (_, first) = (
                f"{directory}/.{file_name}.{task.taskAttemptId()}",
                next(chunks),
            )
            with (
                pa.output_stream(
                    temp_path, compression=None, buffer_size=1 << 16
                ) as file,
                pq.ParquetWriter(file, first.schema, store_schema=False) as writer,
            ):
                writer.write_batch(first)
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            os.replace(temp_path, f"{directory}/{file_name}")
        return iter(())

    key_parts = (
        F.expr(f"coalesce(CAST({quoted(column)} AS STRING), '')")
        for column in partition_by
    )
    data_columns = (
        quoted(column) for column in df.columns if column not in partition_by
    )
    keyed_df = df.select(F.concat_ws("\0", *key_parts).alias("_folder"), *data_columns)
    sorted_df = keyed_df.hint("rebalance", "_folder").sortWithinPartitions("_folder")
    os.makedirs(root)
    sorted_df.mapInArrow(write_batches, "nothing int").write.format("noop").mode(
        "overwrite"
    ).save()


def exceeds_partition_count(
    root: str, partition_by: Sequence[str], threshold: int
) -> bool:
    """Return whether a table has more than `threshold` partitions, stopping the listing early."""
    partition_dirs = Path(root).glob("/".join("*=*" for _ in partition_by))
    return any(islice(partition_dirs, threshold, None))


def read_small_partitions(
    spark: SparkSession, root: str, ddl: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read the partitioned table at `root`, which must be mounted on every executor.

    Every action lists the directories again and fails if `FINISHED_MARKER` is missing.
    Filters on partition columns prune the files of non-matching partitions.
    """

    def list_partitions(paths: pa.Array) -> pa.Array:
        def scan_directory(path: str) -> Iterator[tuple[str, str | None]]:
            for name in os.listdir(path):
                if "=" in name and not _IGNORED_FILE_PATTERN.fullmatch(name):
                    value = name.partition("=")[2]
                    yield f"{path}/{name}", (
                        None if value == HIVE_DEFAULT_PARTITION else unquote(value)
                    )

        if not os.path.exists(f"{root}/{FINISHED_MARKER}"):
            raise FileNotFoundError(f"{root} is not complete; run its last job again")
        entry_type = pa.struct({"_path": pa.string(), "_value": pa.string()})
        return pa.array(
            [list(scan_directory(path)) for path in paths.to_pylist()],
            pa.list_(entry_type),
        )

    def list_splits(paths: pa.Array) -> pa.Array:
        def scan_directory(path: str) -> Iterator[tuple[str, int | None]]:
            for file in os.scandir(path):
                if _IGNORED_FILE_PATTERN.fullmatch(file.name):
                    continue
                if file.stat().st_size > _SMALL_FILE_BYTES:
                    row_groups = range(pq.read_metadata(file.path).num_row_groups)
                    yield from ((file.path, row_group) for row_group in row_groups)
                elif file.stat().st_size:
                    yield file.path, None

        entry_type = pa.struct({"_path": pa.string(), "_group": pa.int32()})
        return pa.array(
            [list(scan_directory(path)) for path in paths.to_pylist()],
            pa.list_(entry_type),
        )

    list_partitions_udf = F.arrow_udf(
        list_partitions, "array<struct<_path: string, _value: string>>"
    )
    list_splits_udf = F.arrow_udf(
        list_splits, "array<struct<_path: string, _group: int>>"
    )
    schema = StructType.fromDDL(ddl)
    partition_columns = []
    # Cost scales with file count, so fix the task count to stop AQE from coalescing by size.
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    paths_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("_path"))
    for column in partition_by:
        value = F.col("_value").cast(schema[column].dataType).alias(column)
        paths_df = paths_df.select(
            *partition_columns, F.inline(list_partitions_udf("_path"))
        )
        paths_df = paths_df.select(*partition_columns, value, "_path").repartition(
            num_tasks, "_path"
        )
        partition_columns.append(quoted(column))
    paths_df = paths_df.select(*partition_columns, F.inline(list_splits_udf("_path")))
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    df = paths_df.repartition(num_tasks, "_path", "_group").select(
        *partition_columns, F.inline(_read_file_rows(data_schema))
    )
    return df.select(*map(quoted, schema.names))


def _read_file_rows(data_schema: StructType) -> Column:
    """Read file `_path`, or its row group `_group`, as a row array. Missing columns are null."""
    empty_table = to_arrow_schema(data_schema).empty_table()

    def to_list_array(tables: Sequence[pa.Table]) -> pa.Array:
        combined = pa.concat_tables(
            [empty_table, *tables], promote_options="permissive"
        )
        aligned = (
            combined.select(empty_table.column_names)
            .cast(empty_table.schema)
            .combine_chunks()
        )
        columns = [column.combine_chunks() for column in aligned.columns]
        offsets = pc.cumulative_sum(pa.array([0, *map(len, tables)], pa.int32()))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, data_schema.names)
        )

    def read_splits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, row_groups in batches:
            tables, buffered_bytes = [], 0
            for path, row_group in zip(paths.to_pylist(), row_groups.to_pylist()):
                with pa.OSFile(path) as source:
                    file = pq.ParquetFile(source, pre_buffer=False)
                    groups_to_read = (
                        range(file.num_row_groups) if row_group is None else [row_group]
                    )
                    tables.append(
                        file.read_row_groups(groups_to_read, use_threads=False)
                    )
                buffered_bytes += tables[-1].get_total_buffer_size()
                if buffered_bytes > _BATCH_BYTES or len(tables) == _BATCH_FILES:
                    yield to_list_array(tables)
                    tables, buffered_bytes = [], 0
            if tables:
                yield to_list_array(tables)

    return F.arrow_udf(read_splits, ArrayType(data_schema))("_path", "_group")
