"""Join events to the catalog on title, artist and length, since the log has no song IDs.

String comparisons are exact and null keys never match. The catalog grows with the service, so it
is broadcast only while it is small. Beyond that, popular songs are hot join keys and are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.numbers import nearest_whole
from starloom.operators.joins import Joiner, salted_join, build_salted_joiner
from starloom.operators.ranking import first_per_group
from starloom.storage.scratch import ScratchDirectory

NAME_JOIN_KEYS = ("song", "artist")
NAME_AND_LENGTH_JOIN_KEYS = ("song", "artist", "length")

_LOG_TO_CATALOG_COLUMNS = {
    "song": "title",
    "artist": "artist_name",
    "length": "duration",
}


def round_to_seconds(df: DataFrame, column: str) -> DataFrame:
    """Round a raw length or duration as staging does, so that 152.6 matches 153.4."""
    return df.withColumn(column, nearest_whole(column))


def alias_catalog_keys(
    catalog_df: DataFrame, join_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Select the catalog's join keys, aliased to the log's column names, followed by `columns`."""
    return catalog_df.selectExpr(
        *(f"{_LOG_TO_CATALOG_COLUMNS[key]} AS {key}" for key in join_keys), *columns
    )


def match_catalog(
    events_df: DataFrame,
    catalog_df: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
    how: str = "inner",
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Join the catalog's `columns` onto events. Duplicate keys on either side cause fan-out.

    If `scratch` is given, a large catalog is joined through buckets in that directory instead of
    a shuffle. Every event column is written to the buckets, so drop unused columns first.
    """
    return build_catalog_joiner(catalog_df, join_keys, columns, how)(events_df, scratch)


def build_catalog_joiner(
    catalog_df: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
    how: str = "inner",
) -> Joiner:
    """Build a `match_catalog` joiner for multiple event batches, analyzing the catalog once."""
    return build_salted_joiner(
        alias_catalog_keys(catalog_df, join_keys, *columns),
        join_keys,
        how,
        skewed_table=True,
    )


def count_matches_per_key(
    catalog_df: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    """Count catalog rows per join key as `count_column`, to size a join without the fan-out."""
    return (
        alias_catalog_keys(catalog_df, join_keys)
        .groupBy(*join_keys)
        .count()
        .withColumnRenamed("count", count_column)
    )


def with_first_match(
    events_df: DataFrame, catalog_df: DataFrame, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add `order_by` and `columns` from the first catalog match on title, artist and length.

    Unmatched events get nulls, and the join never fans out.
    """
    candidates_df = alias_catalog_keys(
        catalog_df, NAME_AND_LENGTH_JOIN_KEYS, order_by, *columns
    )
    first_match_df = first_per_group(
        candidates_df, NAME_AND_LENGTH_JOIN_KEYS, [order_by]
    )
    return salted_join(events_df, first_match_df, NAME_AND_LENGTH_JOIN_KEYS, "left")
