"""Spark execution helpers for the operators: size-bounded Arrow batches and checkpointing."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import sizes_to_offsets, segment_sums
from starloom.session import scoped_settings
from starloom.storage import filesystem
from starloom.storage.scratch import ScratchDirectory

Columns = Mapping[str, np.ndarray | pa.Array | list]

# NumPy needs tens of bytes of working memory per byte of text in a slice.
SLICE_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def checkpoint_to_scratch(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    Losing an executor then only requires recomputing the current step, and disk usage is bounded
    by the largest step rather than the sum of all steps.
    """
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF, unless_set=True):
        return scratch.materialize(df)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the `pack_row` struct and append `extra_cols`, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a text or vector, to group duplicates without shuffling full values."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(value)), F.hex(F.xxhash64(F.lit(1), value))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Add the columns in `ddl` by applying `func` to slices of `inputs`, one result per input row.

    Only `inputs` are serialized to the Python workers. Existing columns of the same name are replaced.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, ddl)

    def compute_batch(values: pa.Array) -> pa.Array:
        chunks = _slice_batch(pa.RecordBatch.from_struct_array(values), SLICE_BYTES)
        return pa.concat_arrays(
            [
                _to_record_batch(func(chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    temp_col = unique_column_name(df, "measures")
    input_struct = F.struct(*(column.alias(key) for key, column in inputs.items()))
    computed_df = df.withColumn(
        temp_col, F.arrow_udf(compute_batch, spark_schema)(input_struct)
    )
    return computed_df.withColumns(
        {field: F.col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch slice, producing any number of output rows."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, slice_bytes):
                yield _to_record_batch(func(chunk), arrow_schema)
        # The Python worker is reused by later tasks, so release this task's unused buffers.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, spark_schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each group, producing any number of rows. The caller must bound group sizes."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, ddl)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(map_group, spark_schema)


def _prepare_arrow_udf(spark: SparkSession, ddl: str) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    spark_schema = StructType.fromDDL(ddl)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `slice_bytes` of text. Oversized rows are never split."""
    sizes = _count_text_bytes(batch.to_struct_array())
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def _count_text_bytes(values: pa.Array) -> np.ndarray:
    """Count the text bytes in each value, recursing into structs and lists."""
    if values.type in _TEXT_TYPES:
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_struct(values.type):
        return sum(map(_count_text_bytes, values.flatten()))
    if pa.types.is_list(values.type) and not pa.types.is_primitive(
        values.type.value_type
    ):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return segment_sums(
            _count_text_bytes(values.flatten()), sizes_to_offsets(lengths)
        )
    return np.zeros(len(values), np.int64)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source to executors once per SparkContext, so they don't need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = ScratchDirectory(spark).folder(f"{package_dir.name}-source.zip")
    filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.to_absolute_uri(spark, zip_path))
    _contexts_with_library.add(spark.sparkContext)
