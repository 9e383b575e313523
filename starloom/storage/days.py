"""Loads partitioned by event day, so that each batch reads only the days it affects.

Loads are named `<day>.<batch_id>`. Rows with a null timestamp go to a separate partition.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS
from starloom.storage.table import LOAD_COLUMN, Table

_UNDATED = "undated"


def collect_event_days(df: DataFrame, margin_ms: int = 0) -> set[str]:
    """Collect the distinct days within `margin_ms` of any row's `ts`.

    The margin must be less than a day. The result size is bounded by the number of calendar days.
    """
    days = F.explode(
        F.array(*(_epoch_day(offset_ms) for offset_ms in {-margin_ms, 0, margin_ms}))
    )
    return {day for (day,) in df.select(days).distinct().collect()}


def daily_load_name(batch_id: str) -> Column:
    """Build each row's load name from its event day and the batch ID."""
    return F.concat(_epoch_day(), F.lit(f".{batch_id}"))


def list_loads_for_days(
    table: Table, days: Collection[str], before: str | None = None
) -> list[str]:
    """List the loads for `days`, optionally only those whose batch ID sorts before `before`."""
    load_name_parts = (load.partition(".") for load in table.begun_loads())
    return [
        f"{day}.{batch_id}"
        for day, _, batch_id in load_name_parts
        if day in days and (before is None or batch_id < before)
    ]


def append_by_day(
    table: Table,
    df: DataFrame,
    days: Collection[str],
    batch_id: str,
    scattered: bool = True,
) -> None:
    """Write a batch whose rows all fall on `days`, overwriting any earlier write of that batch.

    Pass `scattered=False` to skip the shuffle if the rows are already range-partitioned by time.
    """
    output_df = df.select(
        *table.spec.columns, daily_load_name(batch_id).alias(LOAD_COLUMN)
    )
    write_fn = table.replace_scattered_loads if scattered else table.replace_loads
    write_fn(output_df, [f"{day}.{batch_id}" for day in days])


def _epoch_day(offset_ms: int = 0) -> Column:
    """Build the day key as days since the Unix epoch, which works for any `ts` value."""
    epoch_day_sql = f"floor((CAST(ts AS DECIMAL(20)) + {offset_ms}) / {DAY_MS})"
    return F.expr(f"coalesce(concat('day', {epoch_day_sql}), '{_UNDATED}')")
