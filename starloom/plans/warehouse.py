"""Warehouse star schema: input is cleansed in staging; facts and dimensions are deduplicated."""

from pyspark.sql import DataFrame

from starloom.operators.conform import conform_typed_rows
from starloom.operators.joins import salted_join
from starloom.plans import dimensions
from starloom.plans.matching import NAME_AND_LENGTH_JOIN_KEYS, alias_catalog_keys
from starloom.schema import (
    BIGINT,
    DECIMAL,
    DOUBLE,
    INT,
    TIMESTAMP,
    Field,
    LoadRules,
    TableSpec,
    varchar,
)
from starloom.storage.scratch import ScratchDirectory

CLEANSING_RULES = LoadRules(
    empty_as_null=True, blanks_as_null=True, truncate=True, unfit_numbers_as_null=True
)

# The seven warehouse tables. Column order matters because loads map columns by position.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        varchar("artist"),
        varchar("auth"),
        varchar("firstname"),
        varchar("gender", 1),
        Field("iteminsession", INT),
        varchar("lastname"),
        Field("length", DECIMAL),
        varchar("level"),
        varchar("location"),
        varchar("method"),
        varchar("page"),
        Field("registration", DOUBLE),
        Field("sessionid", BIGINT),
        varchar("song"),
        Field("status", INT),
        Field("ts", TIMESTAMP),
        varchar("useragent"),
        Field("userid", BIGINT, digits_only=True),
    ),
    CLEANSING_RULES,
)
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        varchar("song_id", 18),
        Field("num_songs", INT),
        varchar("title"),
        varchar("artist_name"),
        Field("artist_latitude", DECIMAL),
        Field("year", INT),
        Field("duration", DECIMAL),
        varchar("artist_id"),
        Field("artist_longitude", DECIMAL),
        varchar("artist_location"),
    ),
    CLEANSING_RULES,
)
SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", BIGINT),
        Field("start_time", TIMESTAMP),
        Field("user_id", BIGINT, required=True),
        varchar("level"),
        varchar("song_id"),
        varchar("artist_id"),
        Field("session_id", BIGINT),
        varchar("location"),
        varchar("user_agent"),
    ),
)
USERS = TableSpec(
    "users",
    (
        Field("user_id", BIGINT),
        varchar("first_name"),
        varchar("last_name"),
        varchar("gender"),
        varchar("level"),
    ),
)
SONGS = TableSpec(
    "songs",
    (
        varchar("song_id"),
        varchar("title"),
        varchar("artist_id"),
        Field("year", DECIMAL),
        Field("duration", DECIMAL),
    ),
)
ARTISTS = TableSpec(
    "artists",
    (
        varchar("artist_id"),
        varchar("artist_name"),
        varchar("artist_location"),
        Field("artist_latitude", DECIMAL),
        Field("artist_longitude", DECIMAL),
    ),
)
TIME = TableSpec("time", (Field("start_time", TIMESTAMP), *dimensions.CALENDAR_FIELDS))

TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)


def staged_events(log_df: DataFrame) -> DataFrame:
    """Conform the parsed log to the staging schema without writing it."""
    return conform_typed_rows(log_df, STAGING_EVENTS)


def staged_songs(catalog_df: DataFrame) -> DataFrame:
    """Conform the parsed catalog to the staging schema without writing it."""
    return conform_typed_rows(catalog_df, STAGING_SONGS)


def songplays(
    events_df: DataFrame, catalog_df: DataFrame, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Return distinct catalog-matched events from any page, without the surrogate key.

    `location` is the artist's location. The catalog is deduplicated before the join because each
    run appends another copy to staging. If `scratch` is given, a large catalog is joined through
    buckets in that directory instead of a shuffle.
    """
    lookup_df = alias_catalog_keys(
        catalog_df, NAME_AND_LENGTH_JOIN_KEYS, "song_id", "artist_id", "artist_location"
    )
    pruned_df = events_df.select(
        *NAME_AND_LENGTH_JOIN_KEYS, "ts", "userid", "level", "sessionid", "useragent"
    )
    matched_df = salted_join(
        pruned_df, lookup_df.distinct(), NAME_AND_LENGTH_JOIN_KEYS, scratch=scratch
    )
    return matched_df.selectExpr(
        "ts AS start_time",
        "userid AS user_id",
        "level",
        "song_id",
        "artist_id",
        "sessionid AS session_id",
        "artist_location AS location",
        "useragent AS user_agent",
    ).distinct()


def users(events_df: DataFrame) -> DataFrame:
    """Return distinct user attributes from all events with a non-null user ID."""
    return dimensions.distinct_users(events_df.filter("userid IS NOT NULL"))


def songs(catalog_df: DataFrame) -> DataFrame:
    """Return distinct songs with a non-null song ID."""
    return dimensions.distinct_songs(catalog_df.filter("song_id IS NOT NULL"))


def artists(catalog_df: DataFrame) -> DataFrame:
    """Return distinct artist attributes with a non-null artist ID."""
    return dimensions.distinct_artists(catalog_df.filter("artist_id IS NOT NULL"))


def time(events_df: DataFrame) -> DataFrame:
    """Return one time dimension row per distinct event timestamp."""
    timestamps_df = (
        events_df.filter("ts IS NOT NULL").selectExpr("ts AS start_time").distinct()
    )
    return dimensions.time_rows(timestamps_df, sunday=0)
