"""Maintain the songs and artists dimensions, with one row per id, as song files arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import has_content
from starloom.maintenance.upsert import upsert_with_actions
from starloom.operators.conform import SOURCE_FAULT, SOURCE_PATH, SOURCE_TEXT
from starloom.operators.ranking import first_per_group
from starloom.plans.dimensions import SONG_COLUMNS
from starloom.schema import BIGINT, DOUBLE, TIMESTAMP, Field, LoadRules, TableSpec
from starloom.sources.records import (
    json_double,
    json_string,
    json_value,
    with_json_object,
)
from starloom.storage.table import Table

SONG_PREFIX = "song_data"

# modified_at is null for songs that have not been updated since the initial catalog load.
SONGS = TableSpec(
    "songs",
    (
        Field("song_id", required=True),
        Field("title"),
        Field("artist_id"),
        Field("year", BIGINT),
        Field("duration", DOUBLE),
        Field("source_file"),
        Field("modified_at", TIMESTAMP),
    ),
)
SONG_DELIVERIES = TableSpec(
    "song_deliveries",
    SONGS.fields,
    LoadRules(unfit_numbers_as_null=True, non_numbers_as_null=True),
)
ARTISTS = TableSpec(
    "artists",
    (
        Field("artist_id", required=True),
        Field("name"),
        Field("location"),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
        Field("records", BIGINT),
    ),
)


def deduplicate_songs(catalog: DataFrame) -> DataFrame:
    """Return the catalog row with the smallest song_file for each non-null song_id."""
    return first_per_group(
        catalog.filter("song_id IS NOT NULL"), ["song_id"], ["song_file"]
    )


def seed_songs(songs: Table, catalog: DataFrame) -> None:
    """Overwrite a `SONGS` table with one row per non-empty song_id in the parsed catalog."""
    records = deduplicate_songs(catalog.filter("song_id <> ''"))
    songs.replace(records.selectExpr(*SONG_COLUMNS, "song_file", "NULL AS modified_at"))


def upsert_songs(
    songs: Table, staging: Table, files: DataFrame, prefix: str = SONG_PREFIX
) -> DataFrame:
    """Upsert raw song files into a `SONGS` table and return its rows with an `action` column.

    Files are parsed once into `staging`, which quarantines any that are outside the prefix, are
    not a JSON object or have no song id. The latest file is kept for each song, with ties broken
    by greatest path. The same ordering applies against files merged by earlier calls.
    """
    staging.replace(
        _parse_song_files(files, prefix).select(
            F.nullif(json_string("song_id"), F.lit("")).alias("song_id"),
            json_string("title").alias("title"),
            json_string("artist_id").alias("artist_id"),
            json_value("year").alias("year"),
            json_value("duration").alias("duration"),
            "file_path",
            "modified_at",
            F.col("file_path").alias(SOURCE_PATH),
            F.col("file_text").alias(SOURCE_TEXT),
            SOURCE_FAULT,
        )
    )
    newest_first = [F.desc("modified_at"), F.desc("source_file")]
    latest_songs = first_per_group(staging.read(), ["song_id"], newest_first)
    existing = songs.read().filter("modified_at IS NOT NULL")
    existing_versions = existing.selectExpr(
        "song_id", "struct(modified_at, source_file) AS held"
    )
    updates = latest_songs.join(existing_versions, "song_id", "left").filter(
        "held IS NULL OR struct(modified_at, source_file) >= held"
    )
    return upsert_with_actions(songs, updates.drop("held"), ["song_id"])


def parse_late_records(files: DataFrame, prefix: str = SONG_PREFIX) -> DataFrame:
    """Extract join keys and ids from raw song files as catalog columns; missing values are null."""
    string_fields = ("title", "artist_name", "song_id", "artist_id")
    return _parse_song_files(files, prefix).select(
        F.col("file_path").alias("song_file"),
        *(json_string(key).alias(key) for key in string_fields),
        json_double("duration").alias("duration"),
    )


def build_artists_by_mode(catalog: DataFrame) -> DataFrame:
    """Build one `ARTISTS` row per non-blank artist id from each attribute's most frequent value.

    Name, location and the coordinate pair are chosen independently, ignoring invalid values. Ties
    are broken by smallest value.
    """
    records = catalog.filter(has_content("artist_id"))
    has_valid_coordinates = F.expr(
        "abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180"
    )
    artists = records.groupBy("artist_id").agg(F.expr("count(*) AS records"))
    for modes in (
        _most_frequent(records, has_content("artist_name"), "artist_name"),
        _most_frequent(records, has_content("artist_location"), "artist_location"),
        _most_frequent(
            records, has_valid_coordinates, "artist_latitude", "artist_longitude"
        ),
    ):
        artists = artists.join(modes, "artist_id", "left")
    attribute_exprs = (
        f"artist_{column} AS {column}" for column in ARTISTS.columns[1:-1]
    )
    return artists.selectExpr("artist_id", *attribute_exprs, "records")


def _parse_song_files(files: DataFrame, prefix: str) -> DataFrame:
    has_prefix = F.col("file_path").startswith(prefix)
    parsed = with_json_object(
        files.withColumn("offer", F.when(has_prefix, F.col("file_text"))), "offer"
    )
    reject_reason = F.when(has_prefix, F.col(SOURCE_FAULT)).otherwise("outside_prefix")
    return parsed.withColumn(SOURCE_FAULT, reject_reason)


def _most_frequent(records: DataFrame, is_valid: Column, *columns: str) -> DataFrame:
    value_counts = records.filter(is_valid).groupBy("artist_id", *columns).count()
    return first_per_group(
        value_counts, ["artist_id"], [F.desc("count"), *columns]
    ).drop("count")
