"""Aggregates, charts and rankings over the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_digits
from starloom.functions.text import has_content, is_mobile
from starloom.functions.times import epoch_ms_to_date, epoch_ms_to_week
from starloom.maintenance.catalog import deduplicate_songs
from starloom.operators.joins import salted_join
from starloom.operators.ranking import top_per_group, top_with_share
from starloom.plans.events import plays
from starloom.plans.matching import (
    NAME_AND_LENGTH_JOIN_KEYS,
    round_to_seconds,
    alias_catalog_keys,
)
from starloom.storage.scratch import materialize

_CHART_ENTRY_KEYS = ["week_start", "artist", "song"]


def plays_cube(log: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners over a cube of month, level, gender and device.

    `rolled_up` is a bitmask of the omitted dimensions (8, 4, 2 and 1 respectively). Plays are
    pre-aggregated by listener and all four dimensions, so only those rows are expanded 16 times.
    """
    dimensions = ["month", "level", "gender", "is_mobile"]
    play_attributes = plays(log).select(
        F.trunc(epoch_ms_to_date("ts"), "month").alias("month"),
        "level",
        "gender",
        is_mobile("useragent").alias("is_mobile"),
        parse_digits("userid").alias("user_id"),
    )
    plays_per_listener = play_attributes.groupBy(*dimensions, "user_id").count()
    totals = plays_per_listener.cube(*dimensions).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(count) AS plays"),
        F.expr("count(DISTINCT user_id) AS listeners"),
    )
    return totals.select("rolled_up", *dimensions, "plays", "listeners")


def weekly_song_chart(log: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top songs with listener counts and their overall rank the previous week.

    The chart has at most `top_n` rows per calendar week regardless of log size, so it is safe
    to broadcast. Listeners are counted only for songs in the chart.
    """
    dated_plays = plays(log).withColumn("week_start", epoch_ms_to_week("ts"))
    dated_plays = dated_plays.filter(
        "week_start IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL"
    )
    weekly_counts = materialize(
        dated_plays.groupBy(*_CHART_ENTRY_KEYS).agg(F.expr("count(*) AS plays"))
    )
    chart = top_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "artist", "song"], top_n
    )
    entries = dated_plays.join(F.broadcast(chart), _CHART_ENTRY_KEYS).groupBy(
        *chart.columns
    )
    entries = entries.agg(F.count_distinct(parse_digits("userid")).alias("listeners"))
    return entries.join(
        _compute_previous_ranks(chart, weekly_counts), ["week_start", "place"], "left"
    ).select(
        "week_start", "place", "artist", "song", "plays", "listeners", "previous_place"
    )


def top_artists_by_location(
    log: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top catalog artists per listener location, with their share of its plays."""
    plays_with_location = round_to_seconds(
        plays(log).filter(has_content("location")), "length"
    )
    songs_with_artist = round_to_seconds(
        catalog.filter("artist_id IS NOT NULL"), "duration"
    )
    artist_lookup = alias_catalog_keys(
        songs_with_artist, NAME_AND_LENGTH_JOIN_KEYS, "artist_id"
    ).distinct()
    grouped = salted_join(
        plays_with_location, artist_lookup, NAME_AND_LENGTH_JOIN_KEYS
    ).groupBy("location", "artist_id")
    play_counts = grouped.agg(F.expr("count(*) AS plays"))
    top_artists = top_with_share(
        play_counts, ["location"], "plays", ["artist_id"], top_n
    )
    return top_artists.select("location", "place", "artist_id", "plays", "share")


def catalog_reach_by_decade(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songs, unplayed songs and plays per release decade."""
    deduplicated = round_to_seconds(deduplicate_songs(catalog), "duration")
    decade_sql = "IF(year > 0, year - year % 10, NULL) AS decade"
    songs = alias_catalog_keys(deduplicated, NAME_AND_LENGTH_JOIN_KEYS, decade_sql)
    play_counts = (
        round_to_seconds(plays(log), "length")
        .groupBy(*NAME_AND_LENGTH_JOIN_KEYS)
        .count()
    )
    grouped = salted_join(
        songs, play_counts, NAME_AND_LENGTH_JOIN_KEYS, "left"
    ).groupBy("decade")
    return grouped.agg(
        F.expr("count(*) AS songs"),
        F.expr("count_if(count IS NULL) AS unplayed_songs"),
        F.expr("coalesce(sum(count), 0) AS plays"),
    )


def _compute_previous_ranks(chart: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Compute previous-week ranks by counting songs at or above each entry, avoiding a full sort."""
    sort_key = "named_struct('plays', -plays, 'artist', artist, 'song', song)"
    shifted_chart = chart.selectExpr(
        "date_sub(week_start, 7) AS week_start", "artist", "song", "place"
    )
    previous_week = weekly_counts.join(F.broadcast(shifted_chart), _CHART_ENTRY_KEYS)
    previous_week = previous_week.selectExpr(
        "week_start", "place", f"{sort_key} AS own"
    )
    ranked_at_or_above = weekly_counts.join(
        F.broadcast(previous_week), "week_start"
    ).filter(f"{sort_key} <= own")
    return ranked_at_or_above.groupBy(
        F.expr("date_add(week_start, 7) AS week_start"), "place"
    ).agg(F.expr("int(count(*)) AS previous_place"))
