"""Data lake star schema: raw values, joined on title and artist only, in partitioned Parquet."""

from pyspark.sql import DataFrame

from starloom.functions.keys import unique_row_id
from starloom.functions.times import epoch_ms_to_timestamp
from starloom.plans import dimensions
from starloom.plans.events import plays
from starloom.plans.matching import NAME_JOIN_KEYS, match_catalog
from starloom.schema import BIGINT, DOUBLE, INT, TIMESTAMP, Field, TableSpec
from starloom.storage.lake import LakeTable
from starloom.storage.scratch import ScratchDirectory

# The five lake tables and their partition columns.
SONGPLAYS = LakeTable(
    TableSpec(
        "songplays",
        (
            Field("songplay_id", BIGINT),
            Field("start_time", TIMESTAMP),
            Field("user_id"),
            Field("level"),
            Field("artist_id"),
            Field("session_id", BIGINT),
            Field("location"),
            Field("user_agent"),
            Field("year", INT),
            Field("month", INT),
        ),
    ),
    partition_by=("year", "month"),
)
USERS = LakeTable(
    TableSpec(
        "users",
        (
            Field("user_id"),
            Field("first_name"),
            Field("last_name"),
            Field("level"),
            Field("gender"),
        ),
    )
)
SONGS = LakeTable(
    TableSpec(
        "songs",
        (
            Field("song_id"),
            Field("title"),
            Field("artist_id"),
            Field("year", BIGINT),
            Field("duration", DOUBLE),
        ),
    ),
    partition_by=("year", "artist_id"),
)
ARTISTS = LakeTable(
    TableSpec(
        "artists",
        (
            Field("artist_id"),
            Field("name"),
            Field("location"),
            Field("latitude", DOUBLE),
            Field("longitude", DOUBLE),
        ),
    )
)
TIME = LakeTable(
    TableSpec("time", (Field("start_time", TIMESTAMP), *dimensions.CALENDAR_FIELDS)),
    partition_by=("year", "month"),
)

TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)


def songplays(
    log_df: DataFrame, catalog_df: DataFrame, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Join plays to the catalog on title and artist, ignoring length, with one row per match.

    If `scratch` is given, a large catalog is joined through buckets in that directory instead of
    a shuffle.
    """
    pruned_df = _get_plays_with_start_time(log_df).select(
        *NAME_JOIN_KEYS,
        "start_time",
        "userid",
        "level",
        "sessionid",
        "location",
        "useragent"
    )
    matched_df = match_catalog(
        pruned_df, catalog_df, NAME_JOIN_KEYS, ["artist_id"], scratch=scratch
    )
    return matched_df.withColumn("songplay_id", unique_row_id()).selectExpr(
        "songplay_id",
        "start_time",
        "userid AS user_id",
        "level",
        "artist_id",
        "sessionid AS session_id",
        "location",
        "useragent AS user_agent",
        "year(start_time) AS year",
        "month(start_time) AS month",
    )


def users(log_df: DataFrame) -> DataFrame:
    """Return distinct user attributes from all plays, including rows without a user ID."""
    users_df = dimensions.distinct_users(plays(log_df))
    return users_df.select("userid", "firstname", "lastname", "level", "gender")


def songs(catalog_df: DataFrame) -> DataFrame:
    """Return one row per catalog record, keeping duplicates."""
    return catalog_df.select(*dimensions.SONG_COLUMNS)


def artists(catalog_df: DataFrame) -> DataFrame:
    """Return distinct artist attributes, including rows without an artist ID."""
    return dimensions.distinct_artists(catalog_df)


def time(log_df: DataFrame) -> DataFrame:
    """Return one time dimension row per play, matched or not, keeping duplicate timestamps."""
    return dimensions.time_rows(_get_plays_with_start_time(log_df), sunday=1)


def _get_plays_with_start_time(log_df: DataFrame) -> DataFrame:
    return plays(log_df).withColumn("start_time", epoch_ms_to_timestamp("ts"))
