"""Dimension plans shared by the three star schema variants.

Dimensions are deduplicated on the full row, not by key, so a listener who changes subscription
level has two rows. See `starloom.maintenance` for dimensions with one row per key.
"""

from pyspark.sql import DataFrame

from starloom.functions.times import calendar_parts
from starloom.schema import INT, Field

# The source columns of each dimension, in the target table's column order.
USER_COLUMNS = ("userid", "firstname", "lastname", "gender", "level")
SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)
CALENDAR_FIELDS = tuple(
    Field(part, INT) for part in ("hour", "day", "week", "month", "year", "weekday")
)


def distinct_users(events_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of user attributes."""
    return events_df.select(*USER_COLUMNS).distinct()


def distinct_songs(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of song attributes."""
    return catalog_df.select(*SONG_COLUMNS).distinct()


def distinct_artists(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of artist attributes."""
    return catalog_df.select(*ARTIST_COLUMNS).distinct()


def time_rows(df: DataFrame, sunday: int) -> DataFrame:
    """Return each row's `start_time` with its calendar parts."""
    return df.select("start_time", *calendar_parts("start_time", sunday))
