"""Gated star schema for the scheduled job: no cleansing, required keys, unmatched plays kept."""

from pyspark.sql import DataFrame

from starloom.functions.keys import hash_key
from starloom.functions.times import epoch_ms_to_second
from starloom.operators.conform import conform_typed_rows
from starloom.operators.joins import Joiner
from starloom.plans import dimensions, warehouse
from starloom.plans.events import plays
from starloom.plans.matching import NAME_AND_LENGTH_JOIN_KEYS, build_catalog_joiner
from starloom.schema import (
    BIGINT,
    DECIMAL,
    INT,
    TEXT_WIDTH,
    TIMESTAMP,
    Field,
    LoadRules,
    TableSpec,
    varchar,
)
from starloom.storage.scratch import ScratchDirectory

LENIENT_NUMBERS = LoadRules(unfit_numbers_as_null=True)

# The scheduled job's seven tables. Column order matters because loads map columns by position.
STAGING_EVENTS = warehouse.STAGING_EVENTS.with_rules(LENIENT_NUMBERS).with_fields(
    varchar("gender"),
    Field("registration", DECIMAL),
    Field("ts", BIGINT),
    Field("userid", BIGINT, width=TEXT_WIDTH, digits_only=True),
)
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Field("num_songs", INT),
        varchar("artist_id"),
        varchar("artist_name"),
        Field("artist_latitude", DECIMAL),
        Field("artist_longitude", DECIMAL),
        varchar("artist_location"),
        varchar("song_id"),
        varchar("title"),
        Field("duration", DECIMAL),
        Field("year", INT),
    ),
    LENIENT_NUMBERS,
)

# Strict staging specs for unparsed input: records with invalid numeric values are also rejected.
EXACT_STAGING_EVENTS = STAGING_EVENTS.with_rules(LoadRules()).with_fields(
    Field("userid", BIGINT)
)
EXACT_STAGING_SONGS = STAGING_SONGS.with_rules(LoadRules())

SONGPLAYS = TableSpec(
    "songplays",
    (
        varchar("playid", 32, required=True),
        Field("start_time", TIMESTAMP, required=True),
        Field("userid", BIGINT, required=True),
        varchar("level"),
        varchar("songid"),
        varchar("artistid"),
        Field("sessionid", BIGINT),
        varchar("location"),
        varchar("user_agent"),
    ),
)
USERS = TableSpec(
    "users",
    (
        Field("userid", BIGINT, required=True),
        varchar("first_name"),
        varchar("last_name"),
        varchar("gender"),
        varchar("level"),
    ),
)
SONGS = TableSpec(
    "songs",
    (
        varchar("songid", required=True),
        varchar("title"),
        varchar("artistid"),
        Field("year", INT),
        Field("duration", DECIMAL),
    ),
)
ARTISTS = TableSpec(
    "artists",
    (
        varchar("artistid", required=True),
        varchar("name"),
        varchar("location"),
        # Existing queries depend on this misspelling.
        Field("lattitude", DECIMAL),
        Field("longitude", DECIMAL),
    ),
)
TIME = warehouse.TIME.with_fields(
    Field("start_time", TIMESTAMP, required=True), varchar("month"), varchar("weekday")
)

FACT_TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS)
TABLES = (*FACT_TABLES, USERS, SONGS, ARTISTS, TIME)


def staged_events(log_df: DataFrame) -> DataFrame:
    """Conform the parsed log to the staging schema without writing it."""
    return conform_typed_rows(log_df, STAGING_EVENTS)


def conform_staging_songs(catalog_df: DataFrame) -> DataFrame:
    """Conform the parsed catalog to the staging schema without writing it."""
    return conform_typed_rows(catalog_df, STAGING_SONGS)


def build_keyed_plays(events_df: DataFrame) -> DataFrame:
    """Return plays with `start_time` truncated to the second and a non-unique `playid`."""
    return _with_keys(plays(events_df))


def songplays(
    events_df: DataFrame,
    catalog_df: DataFrame,
    *extra_columns: str,
    scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Left join plays to the catalog, giving one row per match or one with null IDs if unmatched.

    `extra_columns` from the events are appended after the fact columns. If `scratch` is given, a
    large catalog is joined through buckets in that directory instead of a shuffle.
    """
    return build_songplays_joiner(catalog_df, *extra_columns)(events_df, scratch)


def build_songplays_joiner(catalog_df: DataFrame, *extra_columns: str) -> Joiner:
    """Build a `songplays` joiner for multiple event batches, analyzing the catalog only once."""
    id_columns = ["song_id", "artist_id"]
    join_catalog = build_catalog_joiner(
        catalog_df, NAME_AND_LENGTH_JOIN_KEYS, id_columns, "left"
    )
    fact_columns = [
        "playid",
        "start_time",
        "userid",
        "level",
        *id_columns,
        "sessionid",
        "location",
        "useragent",
    ]
    required_columns = {*NAME_AND_LENGTH_JOIN_KEYS, "ts", *fact_columns, *extra_columns}

    def build_facts(
        df: DataFrame, scratch: ScratchDirectory | None = None
    ) -> DataFrame:
        pruned_df = plays(df).drop(
            *(c for c in df.columns if not {c, c.lower()} & required_columns)
        )
        # Hashes do not compress, so compute the key after the join to avoid shuffling it.
        return _with_keys(join_catalog(pruned_df, scratch)).select(
            *fact_columns, *extra_columns
        )

    return build_facts


def users(events_df: DataFrame) -> DataFrame:
    """Return distinct user attributes from all plays. Null IDs are rejected on load."""
    return dimensions.distinct_users(plays(events_df))


def songs(catalog_df: DataFrame) -> DataFrame:
    """Return distinct songs. Null IDs are rejected on load."""
    return dimensions.distinct_songs(catalog_df)


def artists(catalog_df: DataFrame) -> DataFrame:
    """Return distinct artist attributes. Null IDs are rejected on load."""
    return dimensions.distinct_artists(catalog_df)


def time(stored_songplays_df: DataFrame) -> DataFrame:
    """Return one time dimension row per fact row, keeping duplicate timestamps."""
    return dimensions.time_rows(stored_songplays_df, sunday=0)


def _with_keys(plays_df: DataFrame) -> DataFrame:
    timestamped_df = plays_df.withColumn("start_time", epoch_ms_to_second("ts"))
    return timestamped_df.withColumn("playid", hash_key("sessionid", "start_time"))
