"""Audits of play-to-catalog matching. Both sides are aggregated to counts before the join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_ms_to_date
from starloom.operators.joins import lookup
from starloom.plans.events import plays
from starloom.plans.matching import (
    NAME_JOIN_KEYS,
    NAME_AND_LENGTH_JOIN_KEYS,
    round_to_seconds,
    alias_catalog_keys,
    count_matches_per_key,
)


def match_rule_reconciliation(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the fact rows that each matching rule produces from the same plays, per day.

    name_rows uses the lake's rule, full_rows the warehouse's before deduplication, and
    kept_rows the scheduled job's, which also keeps unmatched plays.
    """
    day = epoch_ms_to_date("ts").alias("day")
    play_counts = (
        round_to_seconds(plays(log), "length")
        .groupBy(day, *NAME_AND_LENGTH_JOIN_KEYS)
        .count()
    )
    catalog = round_to_seconds(catalog, "duration")
    play_counts = _with_match_count(play_counts, catalog, NAME_JOIN_KEYS, "by_name")
    play_counts = _with_match_count(
        play_counts, catalog, NAME_AND_LENGTH_JOIN_KEYS, "in_full"
    )
    return play_counts.groupBy("day").agg(
        F.expr("sum(count) AS plays"),
        F.expr("sum(count * by_name) AS name_rows"),
        F.expr("sum(count * in_full) AS full_rows"),
        F.expr("sum(count * greatest(in_full, 1)) AS kept_rows"),
        F.expr("sum(IF(in_full = 0, count, 0)) AS unmatched_plays"),
        F.expr("sum(IF(in_full > 1, count, 0)) AS multi_match_plays"),
    )


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played songs with no full match, with the first applicable reason and play count."""
    play_counts = (
        round_to_seconds(plays(log), "length")
        .groupBy(*NAME_AND_LENGTH_JOIN_KEYS)
        .count()
    )
    catalog_keys = alias_catalog_keys(
        round_to_seconds(catalog, "duration"), NAME_AND_LENGTH_JOIN_KEYS
    ).distinct()
    unmatched = lookup(
        play_counts, catalog_keys, NAME_AND_LENGTH_JOIN_KEYS, "left_anti"
    )
    songs = unmatched.groupBy("artist", "song").agg(F.expr("sum(count) AS plays"))
    songs = _with_match_count(songs, catalog, NAME_JOIN_KEYS, "by_name")
    songs = _with_match_count(songs, catalog, ["artist"], "by_artist")
    reason_sql = """CASE
        WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
        WHEN by_artist = 0 THEN 'unknown_artist'
        WHEN by_name = 0 THEN 'unknown_title'
        ELSE 'length_differs'
    END"""
    return songs.selectExpr("artist", "song", f"{reason_sql} AS reason", "plays")


def _with_match_count(
    songs: DataFrame, catalog: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    return lookup(
        songs,
        count_matches_per_key(catalog, join_keys, count_column),
        join_keys,
        "left",
    ).fillna(0, [count_column])
