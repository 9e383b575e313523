"""Predefined maintenance queries over the datasets in a data directory, run on scratch tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.lake import open_lake
from starloom.maintenance import catalog, files, plays, users
from starloom.maintenance.fuzzy import find_fuzzy_matches
from starloom.plans import lake as lake_plans
from starloom.sources.datasets import (
    activity_log,
    prior_users,
    song_catalog,
    song_files,
)
from starloom.storage.scratch import materialize, new_scratch_location
from starloom.storage.table import create_scratch_table


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users dimension after upserting each listener's latest attributes from the log."""
    table = create_scratch_table(spark, users.USERS)
    table.replace(prior_users(spark, data_dir))
    return users.upsert_users(table, activity_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each listener's subscription level."""
    history = create_scratch_table(spark, users.LEVEL_HISTORY)
    users.replace_level_history(history, activity_log(spark, data_dir))
    return history.read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs dimension after upserting incoming song files into the initial catalog."""
    songs = create_scratch_table(spark, catalog.SONGS)
    staging = create_scratch_table(spark, catalog.SONG_DELIVERIES)
    catalog.seed_songs(songs, song_catalog(spark, data_dir))
    return catalog.upsert_songs(songs, staging, song_files(spark, data_dir)).drop(
        "modified_at"
    )


def artists_one_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an artists dimension with one row per id, so that joins do not fan out."""
    artists = create_scratch_table(spark, catalog.ARTISTS)
    artists.replace(catalog.build_artists_by_mode(song_catalog(spark, data_dir)))
    return artists.read()


def songplays_merge(
    spark: SparkSession, data_dir: str, first_prefix: str = "log_data/2018/"
) -> DataFrame:
    """Merge the files under `first_prefix`, then all files, and return one row per play."""
    log = activity_log(spark, data_dir)
    table = create_scratch_table(spark, plays.MERGED_PLAYS)
    plays.merge_plays(table, log.filter(F.col("log_file").startswith(first_prefix)))
    plays.merge_plays(table, log)
    return table.read().drop("ts")


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays after backfilling missing ids from late-arriving song files."""
    table = create_scratch_table(spark, plays.MATCHED_PLAYS)
    plays.append_matched_plays(
        table, activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )
    plays.rematch_plays(table, catalog.parse_late_records(song_files(spark, data_dir)))
    return table.read().drop("length")


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy catalog match for each played song with no exact match."""
    return find_fuzzy_matches(
        activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per lake table and user id, before and after erasing closed accounts."""
    log = activity_log(spark, data_dir)
    lake = open_lake(spark, new_scratch_location(spark))
    lake.replace("users", lake_plans.users(log))
    lake.replace("songplays", lake_plans.songplays(log, song_catalog(spark, data_dir)))

    def count_user_rows(count_column: str) -> DataFrame:
        ids = (
            lake.read(table).select(F.lit(table).alias("table_name"), "user_id")
            for table in files.TABLES_WITH_LISTENERS
        )
        groups = reduce(DataFrame.union, ids).groupBy("table_name", "user_id")
        return groups.agg(F.count("*").alias(count_column))

    counts_before = materialize(count_user_rows("rows_before"))
    files.erase_listeners(lake, files.get_closed_accounts(log))
    counts = counts_before.unionByName(
        count_user_rows("rows_after"), allowMissingColumns=True
    ).fillna(0)
    sums = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return counts.groupBy("table_name", "user_id").agg(*sums)
