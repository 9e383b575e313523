"""Select the top-k rows or the first row per group, applying the limit before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, ranked from 1 in the column `place`.

    Spark optimizes this pattern into a window group limit on both sides of the shuffle, so each
    task sends at most `k` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {int(k)}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_per_group(df, keys, order, 1).drop("place")


def top_with_share(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each group's top `k` rows by amount, with `place` and `share` of the group total.

    Totals are aggregated separately because a window sum would put each entire group in one
    task. Keys must not be null.
    """
    totals_df = df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    top_df = top_per_group(df, keys, [F.desc(amount_col), *tiebreakers], k).join(
        totals_df, list(keys)
    )
    return top_df.withColumn("share", F.expr(f"{amount_col} / _total")).drop("_total")
