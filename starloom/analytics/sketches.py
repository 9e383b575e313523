"""Approximate metrics using mergeable sketches to shuffle fixed-size summaries instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_ms_to_date, epoch_ms_to_week
from starloom.plans.events import (
    filter_session_events,
    filter_listener_events,
    plays,
    filter_timed_listener_plays,
)
from starloom.schema import BIGINT, BINARY, DATE, Field, TableSpec

DAILY_AUDIENCE = TableSpec(
    "daily_audience",
    (Field("day", DATE), Field("plays", BIGINT), Field("sketch", BINARY)),
)

# HyperLogLog sketch with 2^14 registers: at most 16 KB, with a standard error of about 0.8%.
_LISTENER_SKETCH = "hll_sketch_agg(user_id, 14)"
# The relative rank error of the quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Tracking this many songs bounds the error of each count at 0.03% of total plays.
_MAX_TRACKED_SONGS = 10_000
# Number of intermediate groups for merging per-partition song sketches before the final merge.
_MERGE_GROUPS = 256


def estimate_artist_listeners(log: DataFrame) -> DataFrame:
    """Return each artist's exact listener play count and approximate distinct listener count."""
    by_artist = (
        filter_listener_events(plays(log))
        .filter("artist IS NOT NULL")
        .groupBy("artist")
    )
    return by_artist.agg(
        F.expr("count(*) AS plays"),
        F.expr(f"hll_sketch_estimate({_LISTENER_SKETCH}) AS listeners"),
    )


def daily_audience(log: DataFrame) -> DataFrame:
    """Build `DAILY_AUDIENCE` rows: each day's listener play count and an HLL sketch of user ids."""
    by_day = filter_timed_listener_plays(log).groupBy(
        epoch_ms_to_date("ts").alias("day")
    )
    return by_day.agg(
        F.expr("count(*) AS plays"), F.expr(f"{_LISTENER_SKETCH} AS sketch")
    )


def roll_up_listeners(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into plays and estimated listeners by day, week, month and overall."""
    periods = """stack(
        4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', NULL
    ) AS (grain, period_start)"""
    return (
        summaries.selectExpr(periods, "plays", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(plays) AS plays"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS listeners"),
        )
    )


def estimate_session_length_quantiles(log: DataFrame) -> DataFrame:
    """Return the session count and approximate p50, p90 and p99 session length by start week."""
    session_lengths = (
        filter_session_events(log)
        .groupBy("sessionid")
        .agg(
            epoch_ms_to_week("min(ts)").alias("week_start"),
            F.expr("max(ts) - min(ts) AS ms"),
        )
    )
    weekly_stats = session_lengths.groupBy("week_start").agg(
        F.expr("count(*) AS sessions"),
        F.expr(
            f"percentile_approx(ms, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS at"
        ),
    )
    return weekly_stats.selectExpr(
        "week_start",
        "sessions",
        "at[0] AS p50_ms",
        "at[1] AS p90_ms",
        "at[2] AS p99_ms",
    )


def find_heavy_hitter_songs(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find songs whose estimated share of all plays is at least `min_share`.

    Returns artist, song, plays (accurate to within 0.0003 * total_plays) and total_plays (exact).
    A frequent-items sketch is built in a single scan, so the long tail of songs is never shuffled.
    """
    valid_plays = plays(log).dropna(subset=["artist", "song"])
    # The sketch needs a single string key per song. Length-prefixing the artist avoids collisions.
    song_keys = valid_plays.selectExpr(
        "concat(CAST(length(artist) AS STRING), ':', artist, song) AS item",
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group",
    )
    partial_sketches = song_keys.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_SONGS}) AS sketch"),
        F.expr("count(*) AS plays"),
    )
    # Group by a constant so empty input returns no rows; a global merge would fail on it.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_SONGS}) AS sketch"),
        F.expr("sum(plays) AS total_plays"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_SONGS}))", "total_plays"
    )
    artist_and_song = "substring(item, instr(item, ':') + 1)"
    artist_length = "int(substring_index(item, ':', 1))"
    return estimates.filter(f"count >= {min_share} * total_plays").selectExpr(
        f"left({artist_and_song}, {artist_length}) AS artist",
        f"substring({artist_and_song}, {artist_length} + 1) AS song",
        "count AS plays",
        "total_plays",
    )
