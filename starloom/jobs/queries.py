"""Predefined queries that load a data directory's activity log and song catalog into scratch tables.

Each reads its results back to preview what a load would store, without modifying permanent tables.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.gated import DIMENSIONS, GatedRun, GateFailed, gated_database
from starloom.jobs.lake import open_lake
from starloom.jobs.loads import load_dimension_checked, load_from_sql, load_table
from starloom.jobs.retry import FAST_RETRY_POLICY
from starloom.jobs.warehouse import run_warehouse_etl
from starloom.operators.literals import create_literal_df
from starloom.plans import events, gated, lake, warehouse
from starloom.quality.checks import Check, CheckFailed, CheckResult
from starloom.quality.outcomes import summarize_load_outcomes
from starloom.schema import (
    BIGINT,
    DATE,
    DECIMAL,
    Field,
    TableSpec,
    sql_string_literal,
    varchar,
)
from starloom.session import run_concurrently
from starloom.sources import datasets
from starloom.sources.staging import ParsedSource, stage
from starloom.storage.database import Database
from starloom.storage.scratch import new_scratch_location
from starloom.storage.table import LOAD_COLUMN, create_scratch_table

# Loading the same log twice halves the percentage of distinct plays, which fails this quality gate.
RERUN_CHECKS = (
    Check("listeners", "SELECT count(DISTINCT userid) FROM songplays", "gt", 0),
    Check(
        "percent_matched",
        "SELECT 100 * count(songid) DIV count(*) FROM songplays",
        "gte",
        25,
    ),
    Check(
        "percent_distinct",
        "SELECT 100 * count(DISTINCT sessionid, start_time) DIV count(*) FROM songplays",
        "gt",
        60,
    ),
    Check(
        "longest_session",
        "SELECT max(plays) FROM (SELECT count(*) AS plays FROM songplays GROUP BY sessionid)",
        "lt",
        100_000,
    ),
)
DAILY_ARTIST_PLAYS = TableSpec(
    "daily_artist_plays",
    (
        Field("day", DATE, required=True),
        varchar("artistid", required=True),
        Field("plays", BIGINT),
        Field("seconds", DECIMAL),
    ),
)
DAILY_ARTIST_PLAYS_SELECT = """
    WITH heard AS (
        SELECT date_from_unix_date(int(ts DIV 86400000)) AS day, artist, song, length, count(*) AS n
        FROM staging_events
        WHERE page = 'NextSong'
        GROUP BY ALL
    ),
    recordings AS (
        SELECT DISTINCT artist_name AS artist, title AS song, duration AS length, artist_id
        FROM staging_songs
    )
    SELECT day, artist_id, sum(n), sum(n * length)
    FROM heard JOIN recordings USING (artist, song, length)
    GROUP BY day, artist_id
"""


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's size after creating, staging, creating again and resetting."""
    database = Database(spark, new_scratch_location(spark), warehouse.TABLES)
    phases = {
        "created": database.reset,
        "staged": lambda: _stage_inputs(database, data_dir),
        "created_again": database.create,
        "reset": database.reset,
    }
    sizes = []
    for phase, run_phase in phases.items():
        run_phase()
        sizes += [(phase, *size) for size in _get_table_sizes(database).collect()]
    ddl = "phase string, table_name string, column_count int, row_count bigint"
    return create_literal_df(spark, sizes, ddl)


def warehouse_second_run(
    spark: SparkSession, data_dir: str, first_prefix: str = "log_data/2018/"
) -> DataFrame:
    """Return the fact table after one run on the logs under `first_prefix` and one on the rest."""
    log_df = datasets.activity_log(spark, data_dir)
    output = new_scratch_location(spark)
    is_first_batch = F.col("log_file").startswith(first_prefix)
    for batch_df in (log_df.filter(is_first_batch), log_df.filter(~is_first_batch)):
        source = ParsedSource(batch_df, "log_file")
        database = run_warehouse_etl(
            spark, source, _catalog_source(spark, data_dir), output
        )
    columns = ("start_time", "user_id", "song_id", "artist_id", "session_id")
    songplays_df = database["songplays"].read_with_loads()
    return songplays_df.selectExpr(
        "songplay_id", f"CAST({LOAD_COLUMN} AS INT) AS run_no", *columns
    )


def warehouse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse users dimension from all cleansed events."""
    staged_df = warehouse.staged_events(datasets.activity_log(spark, data_dir))
    return _stored(warehouse.USERS, warehouse.users(staged_df))


def warehouse_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse songs dimension from the cleansed catalog."""
    staged_df = warehouse.staged_songs(datasets.song_catalog(spark, data_dir))
    return _stored(warehouse.SONGS, warehouse.songs(staged_df))


def warehouse_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse artists dimension from the cleansed catalog."""
    staged_df = warehouse.staged_songs(datasets.song_catalog(spark, data_dir))
    return _stored(warehouse.ARTISTS, warehouse.artists(staged_df))


def warehouse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse time dimension from the date parts of each distinct event timestamp."""
    staged_df = warehouse.staged_events(datasets.activity_log(spark, data_dir))
    return _stored(warehouse.TIME, warehouse.time(staged_df))


def lake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lake artists table from the distinct artist attributes in the raw catalog."""
    return _round_trip_through_lake(
        "artists", lake.artists(datasets.song_catalog(spark, data_dir))
    )


def lake_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lake users table from the distinct user attributes of all plays."""
    return _round_trip_through_lake(
        "users", lake.users(datasets.activity_log(spark, data_dir))
    )


def lake_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lake time table with one row per play, partitioned by year and month."""
    return _round_trip_through_lake(
        "time", lake.time(datasets.activity_log(spark, data_dir))
    )


def gated_etl_failed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a scheduled run's steps, using a nullable fact table so invalid plays reach the gate."""
    database = gated_database(
        spark, new_scratch_location(spark), [gated.SONGPLAYS.accepting_nulls()]
    )
    log = _log_source(spark, data_dir)
    songs = _catalog_source(spark, data_dir)
    run = GatedRun(database, log, songs, datetime.now(UTC), retry=FAST_RETRY_POLICY)
    return run.step_report(_try_execute_run(run))


def star_gate_user_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = RERUN_CHECKS
) -> DataFrame:
    """Return the SQL quality check results for a run and an accidental rerun on the same log."""
    database = gated_database(spark, new_scratch_location(spark))
    reports = []
    log = _log_source(spark, data_dir)
    songs = _catalog_source(spark, data_dir)
    for run_no in (1, 2):
        options = {"run_id": str(run_no), "checks": checks, "retry": FAST_RETRY_POLICY}
        results = _try_execute_run(
            GatedRun(database, log, songs, datetime.now(UTC), **options)
        )
        outcomes = [
            (result.observed, "ok" if result.passed else "failed") for result in results
        ]
        outcomes += [(None, "skipped")] * (len(checks) - len(results))
        time_rows = database["time"].read().count()
        reports += [
            (run_no, check_no, *outcome, time_rows)
            for check_no, outcome in enumerate(outcomes, 1)
        ]
    ddl = "run_no int, check_no int, observed bigint, status string, time_rows bigint"
    return create_literal_df(spark, reports, ddl)


def star_load_modes(
    spark: SparkSession, data_dir: str, first_prefix: str = "log_data/2018/"
) -> DataFrame:
    """Return dimension row counts for two runs that append users and artists and overwrite the rest."""
    database = gated_database(spark, new_scratch_location(spark))
    sizes = []
    log_df = datasets.activity_log(spark, data_dir)
    songs = _catalog_source(spark, data_dir)
    is_first_batch = F.col("log_file").startswith(first_prefix)
    options = {"append_dimensions": {"users", "artists"}, "retry": FAST_RETRY_POLICY}
    for run_no, batch_filter in enumerate((is_first_batch, ~is_first_batch), start=1):
        source = ParsedSource(log_df.filter(batch_filter), "log_file")
        _try_execute_run(
            GatedRun(database, source, songs, datetime.now(UTC), str(run_no), **options)
        )
        counts = run_concurrently(
            spark, *(database[name].read().count for name in DIMENSIONS)
        )
        sizes += [(run_no, *size) for size in zip(DIMENSIONS, counts)]
    return create_literal_df(
        spark, sizes, "run_no int, table_name string, row_count bigint"
    )


def load_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a scheduled run's loaded and rejected rows per table, with the rejection reasons."""
    database = gated_database(spark, new_scratch_location(spark))
    log = _log_source(spark, data_dir)
    songs = _catalog_source(spark, data_dir)
    GatedRun(database, log, songs, datetime.now(UTC), retry=FAST_RETRY_POLICY).execute()
    return summarize_load_outcomes(database).drop(LOAD_COLUMN)


def checked_users_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the scheduled job's users dimension, enforcing its key and checking it is not empty."""
    staging = create_scratch_table(spark, gated.STAGING_EVENTS)
    users = create_scratch_table(spark, gated.USERS)
    stage(staging, _log_source(spark, data_dir), strict)
    load_dimension_checked(users, gated.users(staging.read()), strict=strict)
    return users.read()


def replace_songs_load(
    spark: SparkSession,
    data_dir: str,
    first_prefix: str = "song_data/A/",
    strict: bool = False,
) -> DataFrame:
    """Return the songs dimension after overwriting a partial catalog load with a full load."""
    songs = create_scratch_table(spark, gated.SONGS)
    for catalog_df in _get_partial_and_full_catalogs(spark, data_dir, first_prefix):
        load_table(
            songs,
            gated.songs(gated.conform_staging_songs(catalog_df)),
            append=False,
            strict=strict,
        )
    return songs.read()


def append_artists_load(
    spark: SparkSession,
    data_dir: str,
    first_prefix: str = "song_data/A/A/A",
    strict: bool = False,
) -> DataFrame:
    """Return the artists dimension after appending a partial catalog load and then a full load."""
    artists = create_scratch_table(spark, gated.ARTISTS)
    for catalog_df in _get_partial_and_full_catalogs(spark, data_dir, first_prefix):
        load_table(
            artists,
            gated.artists(gated.conform_staging_songs(catalog_df)),
            strict=strict,
        )
    return artists.read()


def time_from_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scheduled job's time dimension with one row per stored fact row."""
    fact = create_scratch_table(spark, gated.SONGPLAYS)
    time = create_scratch_table(spark, gated.TIME)
    staged_df = gated.staged_events(datasets.activity_log(spark, data_dir))
    catalog_df = gated.conform_staging_songs(datasets.song_catalog(spark, data_dir))
    load_table(fact, gated.songplays(staged_df, catalog_df))
    load_dimension_checked(time, gated.time(fact.read()))
    return time.read()


def load_table_from_user_sql(
    spark: SparkSession,
    data_dir: str,
    target: TableSpec = DAILY_ARTIST_PLAYS,
    query: str = DAILY_ARTIST_PLAYS_SELECT,
    append: bool = True,
) -> DataFrame:
    """Stage both inputs and load `target` from a SELECT over staging_events and staging_songs.

    The default is a fact table of play counts and seconds played per day and catalog artist.
    """
    tables = (gated.STAGING_EVENTS, gated.STAGING_SONGS, target)
    database = Database(spark, new_scratch_location(spark), tables).create()
    _stage_inputs(database, data_dir)
    load_from_sql(database, target.name, query, append)
    return database[target.name].read()


def play_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each play's epoch milliseconds to a timestamp, a whole-second time and an ISO string."""
    return events.extract_play_times(datasets.activity_log(spark, data_dir))


def _try_execute_run(run: GatedRun) -> list[CheckResult]:
    """Execute a run, catching check failures, and return the quality gate's results."""
    try:
        return run.execute()
    except GateFailed as failure:
        return failure.results
    except CheckFailed:
        # The quality gate passed and the dimensions were loaded, but one of them is empty.
        return run.check_fact()


def _log_source(spark: SparkSession, data_dir: str) -> ParsedSource:
    return ParsedSource(datasets.activity_log(spark, data_dir), "log_file")


def _catalog_source(spark: SparkSession, data_dir: str) -> ParsedSource:
    return ParsedSource(datasets.song_catalog(spark, data_dir), "song_file")


def _stage_inputs(database: Database, data_dir: str) -> None:
    spark = database.spark
    run_concurrently(
        spark,
        lambda: stage(database["staging_events"], _log_source(spark, data_dir)),
        lambda: stage(database["staging_songs"], _catalog_source(spark, data_dir)),
    )


def _get_partial_and_full_catalogs(
    spark: SparkSession, data_dir: str, prefix: str
) -> list[DataFrame]:
    catalog_df = datasets.song_catalog(spark, data_dir)
    return [catalog_df.filter(F.col("song_file").startswith(prefix)), catalog_df]


def _stored(spec: TableSpec, df: DataFrame) -> DataFrame:
    table = create_scratch_table(df.sparkSession, spec)
    table.append(df)
    return table.read()


def _round_trip_through_lake(name: str, df: DataFrame) -> DataFrame:
    data_lake = open_lake(df.sparkSession, new_scratch_location(df.sparkSession))
    data_lake.replace(name, df)
    return data_lake.read(name)


def _get_table_sizes(database: Database) -> DataFrame:
    table_dfs = {
        table.spec.name: database.spark.table(table.sql_name) for table in database
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(sql_string_literal(name), str(len(df.columns)), "count(*)")
            for name, df in table_dfs.items()
        ),
    )
