"""Skew-tolerant window operations per key: previous value, next value and row number.

A plain window sends all rows of a key to one task, which a shared account or a very long session
would overload. These operators split each key's rows into chunks of width `span` on the first
ordering column, which must be an integer. Each chunk is processed independently. A second window
over one summary row per chunk then carries state across chunk boundaries.

Neither the keys nor the first ordering column may be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import HOUR_MS

_PRECEDING_FRAME = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    span: int = HOUR_MS,
) -> DataFrame:
    """Add column `name` with the last non-null `value` among the key's strictly earlier rows.

    A single ordering column may have ties. Multiple columns must be jointly unique within a key.
    """
    return _with_nearest_value(df, keys, order, value, name, span, "ASC")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    span: int = HOUR_MS,
) -> DataFrame:
    """Add column `name` with the first non-null `value` among the key's strictly later rows.

    A single ordering column may have ties. Multiple columns must be jointly unique within a key.
    """
    return _with_nearest_value(df, keys, order, value, name, span, "DESC")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    span: int = HOUR_MS,
) -> DataFrame:
    """Add column `name` with the 1-based row number within each key."""
    chunk_keys = [*keys, "_stretch"]
    df = df.withColumn("_stretch", F.expr(f"{order[0]} DIV {span}"))
    offset_sql = f"sum(count) {_over_clause(keys, ['_stretch'], 'ASC', f'ROWS {_PRECEDING_FRAME}')}"
    offsets_df = (
        df.groupBy(*chunk_keys)
        .count()
        .selectExpr(*chunk_keys, f"{offset_sql} AS _carried")
    )
    numbered_df = df.withColumn(
        name, F.expr(f"row_number() {_over_clause(chunk_keys, order, 'ASC')}")
    )
    joined_df = numbered_df.join(offsets_df, chunk_keys, "left")
    row_number = F.expr(f"{name} + coalesce(_carried, 0)")
    return joined_df.withColumn(name, row_number).drop("_stretch", "_carried")


def _over_clause(
    keys: Sequence[str], order: Sequence[str], direction: str, frame: str = ""
) -> str:
    ordering = ", ".join(f"{column} {direction}" for column in order)
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering} {frame})"


def _with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    span: int,
    direction: str,
) -> DataFrame:
    chunk_keys = [*keys, "_stretch"]
    df = df.withColumns({"_stretch": F.expr(f"{order[0]} DIV {span}"), "_value": value})
    agg_fn = "max_by" if direction == "ASC" else "min_by"
    # Parentheses create a struct only for multiple columns. A bare number allows hash aggregation.
    chunk_last_value = F.expr(
        f"{agg_fn}(_value, IF(_value IS NULL, NULL, ({', '.join(order)})))"
    )
    carryover_sql = f"last(_closing, true) {_over_clause(keys, ['_stretch'], direction, f'ROWS {_PRECEDING_FRAME}')}"
    carryover_df = (
        df.groupBy(*chunk_keys)
        .agg(chunk_last_value.alias("_closing"))
        .selectExpr(*chunk_keys, f"{carryover_sql} AS _carried")
    )
    frame = f"{'RANGE' if len(order) == 1 else 'ROWS'} {_PRECEDING_FRAME}"
    nearest_in_chunk = F.expr(
        f"last(_value, true) {_over_clause(chunk_keys, order, direction, frame)}"
    )
    joined_df = df.withColumn(name, nearest_in_chunk).join(
        carryover_df, chunk_keys, "left"
    )
    filled_df = joined_df.withColumn(name, F.coalesce(name, "_carried"))
    return filled_df.drop("_stretch", "_value", "_carried")
