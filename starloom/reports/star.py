"""Reports over the stored star schema tables.

Dimensions may have duplicate keys: a listener who changed plan has two users rows, and the lake has
one time row per play even when timestamps are equal. Counts match a plain three-way join, so such
plays are counted more than once. `quality.keys.dimension_key_audit` reports the affected keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_mobile
from starloom.operators.joins import salted_join


def count_star_join(
    songplays: DataFrame,
    users: DataFrame,
    time: DataFrame,
    time_columns: Sequence[str],
    user_columns: Sequence[str],
    user_key: str = "user_id",
) -> DataFrame:
    """Return the row `count` of songplays joined to users and time, grouped by the given columns.

    To avoid join fan-out, duplicate dimension rows are pre-aggregated into counts that are then
    multiplied, so n plays with the same timestamp produce n rows rather than n squared.
    """
    time_counts = time.groupBy("start_time", *time_columns).agg(
        F.expr("count(*) AS time_rows")
    )
    user_counts = users.groupBy(user_key, *user_columns).agg(
        F.expr("count(*) AS user_rows")
    )
    plays_with_time = salted_join(
        songplays.select(user_key, "start_time"), time_counts, ["start_time"]
    )
    plays_per_user = plays_with_time.groupBy(user_key, *time_columns).agg(
        F.expr("sum(time_rows) AS pairs")
    )
    grouped = plays_per_user.join(user_counts, user_key).groupBy(
        *time_columns, *user_columns
    )
    return grouped.agg(F.expr("sum(pairs * user_rows) AS count"))


def plays_by_weekday_hour_gender(
    songplays: DataFrame, users: DataFrame, time: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the first `limit` play counts ordered by weekday, hour and gender (nulls last)."""
    counts = count_star_join(songplays, users, time, ["weekday", "hour"], ["gender"])
    return counts.orderBy("weekday", "hour", F.asc_nulls_last("gender")).limit(limit)


def plays_by_hour_gender(
    songplays: DataFrame, users: DataFrame, time: DataFrame, limit: int | None = None
) -> DataFrame:
    """Count plays by hour and gender, optionally returning only the first `limit` groups."""
    counts = count_star_join(songplays, users, time, ["hour"], ["gender"])
    return counts if limit is None else counts.orderBy("hour", "gender").limit(limit)


def plays_by_device(songplays: DataFrame) -> DataFrame:
    """Count songplays on mobile and other devices. Plays with no user agent form a third group."""
    return songplays.groupBy(is_mobile("user_agent").alias("is_mobile")).count()


def aggregate_month_artist_plays(
    songplays: DataFrame, year: int, month: int
) -> DataFrame:
    """Count plays, paid plays and sessions per artist in one month, reading only its partition."""
    month_plays = songplays.filter(f"year = {year:d} AND month = {month:d}")
    return month_plays.groupBy("artist_id").agg(
        F.expr("count(*) AS plays"),
        F.expr("count_if(level = 'paid') AS paid_plays"),
        F.expr("count(DISTINCT session_id) AS sessions"),
    )
