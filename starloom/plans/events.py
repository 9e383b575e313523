"""Activity log transformations: filter plays and listener events, and deduplicate events."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import parse_digits
from starloom.functions.times import (
    epoch_ms_to_iso,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
)

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"
IS_PLAY = f"page = '{PLAY_PAGE}'"

# JSON keys of a log record as written by the app, in staging table column order.
LOG_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

# Events have no ID, so rows that match on all of these columns are treated as duplicates.
# ts comes first so that sorting on these columns rarely needs a string comparison.
EVENT_DEDUP_COLUMNS = ("ts", *(key.lower() for key in LOG_KEYS if key != "ts"))


def plays(log_df: DataFrame) -> DataFrame:
    """Filter the log to song play events."""
    return log_df.filter(IS_PLAY)


def distinct_events(log_df: DataFrame) -> DataFrame:
    """Deduplicate events across all source files."""
    return log_df.select(*EVENT_DEDUP_COLUMNS).distinct()


def filter_listener_events(log_df: DataFrame) -> DataFrame:
    """Return signed-in listeners' events with a numeric `user_id`. Anonymous visitors have none."""
    return log_df.withColumn("user_id", parse_digits("userid")).filter(
        "user_id IS NOT NULL"
    )


def filter_timed_listener_events(log_df: DataFrame) -> DataFrame:
    """Return listener events with a non-null timestamp, adding `user_id`."""
    return filter_listener_events(log_df.filter("ts IS NOT NULL"))


def filter_timed_listener_plays(log_df: DataFrame) -> DataFrame:
    """Return listener plays with a non-null timestamp, adding `user_id`."""
    return filter_timed_listener_events(plays(log_df))


def filter_valid_level(log_df: DataFrame) -> DataFrame:
    """Return rows whose subscription level is exactly `free` or `paid`."""
    return log_df.filter("level IN ('free', 'paid')")


def filter_session_events(log_df: DataFrame) -> DataFrame:
    """Return events with a non-null session ID and timestamp."""
    return log_df.filter("sessionid IS NOT NULL AND ts IS NOT NULL")


def extract_play_times(log_df: DataFrame) -> DataFrame:
    """Return each play's time as a timestamp, truncated to the second, and as an ISO string."""
    return plays(log_df).select(
        "sessionid",
        "ts",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        epoch_ms_to_second("ts").alias("start_second"),
        epoch_ms_to_iso("ts").alias("iso_text"),
    )
