"""Predefined reports over the datasets in a data directory.

Reports that query stored star schema tables first build the tables they need in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.lake import open_lake, write_log_tables
from starloom.jobs.warehouse import insert_songplays
from starloom.plans import lake, warehouse
from starloom.reports import dashboards, export, star
from starloom.session import run_concurrently
from starloom.sources.datasets import activity_log, song_catalog
from starloom.storage.scratch import new_scratch_location
from starloom.storage.table import create_scratch_table


def plays_by_weekday_hour_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse songplays by weekday, hour and gender; return the first ten groups by key."""
    events = warehouse.staged_events(activity_log(spark, data_dir))
    catalog = warehouse.staged_songs(song_catalog(spark, data_dir))
    specs = (warehouse.SONGPLAYS, warehouse.USERS, warehouse.TIME)
    songplays, users, time = (create_scratch_table(spark, spec) for spec in specs)
    run_concurrently(
        spark,
        lambda: insert_songplays(songplays, events, catalog),
        lambda: users.append(warehouse.users(events)),
        lambda: time.append(warehouse.time(events)),
    )
    return star.plays_by_weekday_hour_gender(
        songplays.read(), users.read(), time.read()
    )


def plays_by_hour_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lake's songplays to users and time, and count by hour and gender."""
    lake_tables = open_lake(spark, new_scratch_location(spark))
    write_log_tables(
        lake_tables, activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )
    return star.plays_by_hour_gender(
        *map(lake_tables.read, ("songplays", "users", "time"))
    )


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's songplays on mobile versus other devices."""
    return star.plays_by_device(_materialize_lake_songplays(spark, data_dir))


def lake_month_artist_plays(
    spark: SparkSession, data_dir: str, year: int = 2018, month: int = 12
) -> DataFrame:
    """Count plays per artist in one monthly partition of the lake's songplays."""
    return star.aggregate_month_artist_plays(
        _materialize_lake_songplays(spark, data_dir), year, month
    )


def songplays_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one denormalized row per play, in time order."""
    denormalized = export.denormalize_plays(
        activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )
    return export.export_in_time_order(denormalized, new_scratch_location(spark))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for every combination of month, level, gender and device."""
    return dashboards.plays_cube(activity_log(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most played songs of each week, with their rank the previous week."""
    return dashboards.weekly_song_chart(activity_log(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played catalog artists in each listener location."""
    log = activity_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return dashboards.top_artists_by_location(log, catalog)


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, unplayed songs and plays per release decade."""
    log = activity_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return dashboards.catalog_reach_by_decade(log, catalog)


def _materialize_lake_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    lake_tables = open_lake(spark, new_scratch_location(spark))
    facts = lake.songplays(activity_log(spark, data_dir), song_catalog(spark, data_dir))
    lake_tables.replace("songplays", facts)
    return lake_tables.read("songplays")
