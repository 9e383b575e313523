"""Assign gapless row numbers without moving all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.literals import create_literal_df
from starloom.storage.scratch import ScratchDirectory

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    scratch: ScratchDirectory,
    start: int = 0,
    condition: str | None = None,
    step: int = 1,
) -> DataFrame:
    """Set `output_col` to start, start + step and so on, preserving the order of sorted input.

    Rows are numbered within each partition, then offset by the row counts of earlier partitions.
    They are materialized in `scratch` first, so a task retry cannot make the numbering inconsistent
    with the counts. Only one count per partition is collected and broadcast.

    If a SQL `condition` is given, only matching rows are numbered and the rest get null.
    """
    if condition is not None:
        df = df.sortWithinPartitions(F.expr(condition).desc())
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    partition_id = F.expr(
        f"IF({condition or 'true'}, shiftright(_place, {_PARTITION_OFFSET_BITS}), NULL)"
    )
    indexed_df = scratch.materialize(indexed_df.withColumn("_task", partition_id))

    partition_sizes = sorted(
        indexed_df.dropna(subset="_task").groupBy("_task").count().collect()
    )
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    offsets_df = create_literal_df(
        df.sparkSession,
        (
            (partition_id, offset)
            for (partition_id, _), offset in zip(partition_sizes, offsets)
        ),
        "_task bigint, _offset bigint",
    )
    row_number = F.expr(
        f"{start}L + {step}L * (_offset + pmod(_place, {1 << _PARTITION_OFFSET_BITS}))"
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "_task", "left").withColumn(
        output_col, row_number
    )
    return numbered_df.drop("_task", "_place", "_offset")
