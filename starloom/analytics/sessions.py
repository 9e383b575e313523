"""Session analytics: summaries, skip rates, feedback, song transitions and concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_digits
from starloom.functions.times import (
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
)
from starloom.operators.ranking import top_with_share
from starloom.operators.sequences import with_next
from starloom.plans.events import IS_PLAY, distinct_events, filter_session_events, plays

_PLAUSIBLE_LENGTH = "length >= 1 AND length <= 86400"
_IS_REACTION = "page IN ('Like', 'Dislike', 'SaveSong')"
_HAS_ARTIST_AND_SONG = "artist IS NOT NULL AND song IS NOT NULL"


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return each session's user, start and end times, counts, and entry and exit pages."""
    sort_key = "struct(ts, iteminsession, page)"
    events = distinct_events(filter_session_events(log))
    per_artist = events.groupBy(
        "sessionid", F.expr(f"IF({IS_PLAY}, artist, NULL) AS heard")
    ).agg(
        F.min(parse_digits("userid")).alias("user_id"),
        F.expr("count(*) AS events"),
        F.expr(f"count_if({IS_PLAY}) AS plays"),
        F.expr(f"min({sort_key}) AS entry"),
        F.expr(f"max({sort_key}) AS exit"),
    )
    return per_artist.groupBy("sessionid").agg(
        F.expr("min(user_id) AS user_id"),
        epoch_ms_to_timestamp("min(entry).ts").alias("started_at"),
        epoch_ms_to_timestamp("max(exit).ts").alias("ended_at"),
        F.expr("sum(events) AS events"),
        F.expr("sum(plays) AS plays"),
        F.expr("count(heard) AS artists"),
        F.expr("min(entry).page AS entry_page"),
        F.expr("max(exit).page AS exit_page"),
    )


def compute_song_skip_rates(log: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts before halfway."""
    session_plays = (
        filter_session_events(plays(log))
        .select("sessionid", "ts", "artist", "song", "length")
        .distinct()
    )
    with_next_ts = with_next(
        session_plays, ["sessionid"], ["ts"], F.col("ts"), "next_ts"
    )
    eligible_plays = with_next_ts.filter(
        f"next_ts IS NOT NULL AND {_HAS_ARTIST_AND_SONG} AND {_PLAUSIBLE_LENGTH}"
    )
    skip_counts = eligible_plays.groupBy("artist", "song").agg(
        F.expr("count(*) AS judged"),
        F.expr(f"count_if(next_ts - ts < length * {SECOND_MS // 2}) AS skips"),
    )
    return skip_counts.selectExpr("*", "skips / judged AS skip_rate")


def aggregate_song_feedback(log: DataFrame) -> DataFrame:
    """Count likes, dislikes and saves per song, attributing each to its session's preceding play."""
    events = filter_session_events(log).filter(
        f"({IS_PLAY} AND {_HAS_ARTIST_AND_SONG}) OR {_IS_REACTION}"
    )
    timeline = events.selectExpr(
        "sessionid",
        "-ts AS age",
        f"IF({IS_PLAY}, struct(artist, song), NULL) AS started",
        "page",
    ).distinct()
    # Sort newest first. On timestamp ties, reactions precede plays, which sort by artist and song.
    order_by = ["age", "started", "page"]
    return (
        with_next(timeline, ["sessionid"], order_by, F.col("started"), "playing")
        .filter(f"{_IS_REACTION} AND playing IS NOT NULL")
        .groupBy("playing.artist", "playing.song")
        .agg(
            F.expr("count_if(page = 'Like') AS likes"),
            F.expr("count_if(page = 'Dislike') AS dislikes"),
            F.expr("count_if(page = 'SaveSong') AS saves"),
        )
    )


def pair_consecutive_plays(log: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct play's `columns`, plus a `next` struct for the session's next play.

    Timestamp ties are broken by `columns`. Plays with a null in any selected column are dropped.
    """
    distinct_plays = plays(log).select("sessionid", "ts", *columns).dropna().distinct()
    return with_next(
        distinct_plays, ["sessionid"], ["ts", *columns], F.struct(*columns), "next"
    )


def compute_next_song_transitions(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each song's `top_n` most frequent next songs and their share of its transitions."""
    pairs = pair_consecutive_plays(log, "artist", "song").filter("next IS NOT NULL")
    next_song_cols = ["next_artist", "next_song"]
    counts = (
        pairs.selectExpr(
            "artist", "song", "next.artist AS next_artist", "next.song AS next_song"
        )
        .groupBy("artist", "song", *next_song_cols)
        .agg(F.expr("count(*) AS transitions"))
    )
    top_transitions = top_with_share(
        counts, ["artist", "song"], "transitions", next_song_cols, top_n
    )
    return top_transitions.select(
        "artist", "song", "place", *next_song_cols, "transitions", "share"
    )


def compute_peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Return each day's plays started, peak concurrency and the time the peak is first reached.

    Plays are split at hour boundaries so the sweep line runs independently within each hour.
    This avoids an unpartitioned running sum over the whole timeline.
    """
    valid_plays = plays(log).filter(f"ts IS NOT NULL AND {_PLAUSIBLE_LENGTH}")
    intervals = (
        valid_plays.select("sessionid", "ts", "length")
        .distinct()
        .selectExpr("ts", f"ts + floor(length) * {SECOND_MS} AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(ts DIV {HOUR_MS}, (stop - 1) DIV {HOUR_MS})) AS hour",
        )
    )
    clipped_start = f"greatest(ts, hour * {HOUR_MS})"
    deltas = intervals.selectExpr(
        "hour",
        f"stack(2, {clipped_start}, 1, {clipped_start} = ts, stop, -1, false) AS (instant, change, starts)",
    )
    concurrency = (
        deltas.filter(f"instant DIV {HOUR_MS} = hour")
        .groupBy("hour", "instant")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(starts) AS starts"))
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY hour ORDER BY instant) AS running"
        )
    )
    by_day = concurrency.filter("starts > 0").groupBy(
        epoch_ms_to_date("instant").alias("day")
    )
    return by_day.agg(
        F.expr("sum(starts) AS plays"),
        F.expr("max(running) AS peak"),
        epoch_ms_to_timestamp("min(struct(-running, instant)).instant").alias(
            "peak_at"
        ),
    )
