"""Warehouse ETL job: cleanse and stage both inputs, then load the fact table and four dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import warehouse
from starloom.session import run_concurrently
from starloom.sources.staging import Source
from starloom.storage.database import Database
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import Table


def run_warehouse_etl(
    spark: SparkSession,
    log: Source,
    songs: Source,
    output: str,
    *,
    strict: bool = False,
    database_name: str | None = None,
) -> Database:
    """Run the ETL job once against the tables under `output`, creating any that are missing.

    All loads are append-only: the inputs are appended to staging, and each star schema table is
    loaded from the full staging tables. Rerunning without a reset therefore duplicates the first
    run's facts under new surrogate keys. The load ID is the run number, starting at 1.

    Invalid rows are quarantined per table. With `strict`, an invalid row fails its load and aborts
    the run.
    """
    database = Database(spark, output, warehouse.TABLES, database_name).create()
    run_id = str(_get_last_run_number(database) + 1)

    def append(table_name: str, df: DataFrame) -> None:
        database[table_name].append(df, run_id, strict)

    run_concurrently(
        spark,
        lambda: append("staging_events", log.records(spark, warehouse.STAGING_EVENTS)),
        lambda: append("staging_songs", songs.records(spark, warehouse.STAGING_SONGS)),
    )
    events_df = database["staging_events"].read()
    catalog_df = database["staging_songs"].read()
    loads = [
        partial(
            insert_songplays,
            database["songplays"],
            events_df,
            catalog_df,
            run_id,
            strict,
        ),
        partial(append, "users", warehouse.users(events_df)),
        partial(append, "songs", warehouse.songs(catalog_df)),
        partial(append, "artists", warehouse.artists(catalog_df)),
        partial(append, "time", warehouse.time(events_df)),
    ]
    if strict:
        for load in loads:
            load()
    else:
        run_concurrently(spark, *loads)
    return database


def insert_songplays(
    fact: Table,
    events: DataFrame,
    catalog: DataFrame,
    run: str | None = None,
    strict: bool = False,
) -> None:
    """Append fact rows built from staging, continuing surrogate keys from the current maximum."""
    with ScratchDirectory(fact.spark) as scratch:
        songplays_df = warehouse.songplays(events, catalog, scratch)
        fact.insert(
            songplays_df,
            songplays_df.columns,
            identity="songplay_id",
            load=run,
            strict=strict,
        )


def _get_last_run_number(database: Database) -> int:
    run_numbers = (
        int(load_id)
        for table in database
        for load_id in table.loads()
        if load_id.isdecimal()
    )
    return max(run_numbers, default=0)
