"""Prune a large stored table to the rows an incoming batch could match, before joining them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS, floor_to
from starloom.session import get_broadcast_threshold

_MAX_RANGES = 16
_BYTES_PER_KEY = 32


def prune_stored_rows(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    margin: int = 0,
    time_range_cols: tuple[str, str] = ("ts", "ts"),
) -> DataFrame:
    """Filter out stored rows that cannot match the batch, without shuffling them.

    A row is always kept if a batch row has the same `keys` (null-safe) and a `ts` within `margin`
    of the row's time range, or if neither has a timestamp. Other rows may be kept as well.

    The batch's days become literals in a pushed-down filter, so Parquet skips the row groups of
    other days. The batch's keys are also used if they are few enough to broadcast.
    """
    # One row per day, so the collected result is bounded by the date range.
    counts_by_day = dict(batch_df.groupBy(floor_to("ts", DAY_MS)).count().collect())
    start_col, end_col = time_range_cols
    predicates = [
        f"({end_col} >= {start - margin} AND {start_col} < {end + margin})"
        for start, end in _build_covering_ranges(
            sorted(day for day in counts_by_day if day is not None)
        )
    ]
    predicates.append(f"{start_col} IS NULL" if None in counts_by_day else "false")
    in_range_df = stored_df.filter(" OR ".join(predicates))

    if sum(counts_by_day.values()) * _BYTES_PER_KEY > get_broadcast_threshold(
        batch_df.sparkSession
    ):
        return in_range_df
    key_hashes_df = batch_df.select(F.xxhash64(*keys).alias("wanted"))
    return in_range_df.join(
        F.broadcast(key_hashes_df), F.xxhash64(*keys) == F.col("wanted"), "left_semi"
    )


def _build_covering_ranges(days: Sequence[int]) -> list[tuple[int, int]]:
    """Return up to `_MAX_RANGES` ranges that cover the sorted days and exclude the widest gaps."""
    if not days:
        return []
    gaps = [
        (day + DAY_MS, next_day)
        for day, next_day in pairwise(days)
        if next_day > day + DAY_MS
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [
        days[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        days[-1] + DAY_MS,
    ]
    return list(zip(bounds[::2], bounds[1::2]))
