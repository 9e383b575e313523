"""Incrementally load JSON log files into the gated fact table with exactly-once semantics."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.conform import SOURCE_PATH, SOURCE_TEXT
from starloom.operators.joins import Joiner
from starloom.plans import gated
from starloom.quality.checks import enforce, not_null_check
from starloom.sources.records import parse_json_records
from starloom.sources.staging import JsonSource, Source, stage
from starloom.storage.database import Database
from starloom.storage.scratch import ScratchDirectory
from starloom.streaming.arrivals import read_line_stream
from starloom.streaming.runner import (
    BatchHandler,
    StreamRun,
    get_batch_load_name,
    read_batch,
)


def create_incremental_database(
    spark: SparkSession, location: str, name: str | None = None
) -> Database:
    """Create the stream's two staging tables and fact table if they do not exist."""
    return Database(spark, location, gated.FACT_TABLES, name).create()


def start_incremental_songplays(
    database: Database,
    log_source: JsonSource,
    song_source: Source | None,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stage the song catalog, then load log files as they arrive in `log_source.prefix`.

    If `song_source` is None, plays are matched against the previously staged catalog.
    """
    spark = database.spark
    json_paths = log_source.paths(spark, database["staging_events"].spec)
    if song_source is not None:
        stage(database["staging_songs"], song_source)
    lines_df = read_line_stream(spark, log_source.prefix, files_per_batch).toDF(
        SOURCE_PATH, SOURCE_TEXT
    )
    return run.start(lines_df, make_batch_loader(database, json_paths))


def make_batch_loader(database: Database, json_paths: list[str]) -> BatchHandler:
    """Return a batch handler that stages JSON lines and appends their plays to the fact table.

    Quality checks run on the written rows, and an empty batch passes. Invalid records and plays
    without a key go to the staging and fact table quarantines, respectively. The catalog's hot keys
    are cached and recomputed only after it is restaged.
    """
    events_table = database["staging_events"]
    fact_table = database["songplays"]
    catalog_table = database["staging_songs"]

    @lru_cache(maxsize=1)
    def get_joiner(catalog_files: frozenset[str]) -> Joiner:
        return gated.build_songplays_joiner(catalog_table.read())

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        events_table.append(
            parse_json_records(lines_df, json_paths), get_batch_load_name(batch_id)
        )
        join_songplays = get_joiner(frozenset(catalog_table.read().inputFiles()))
        with ScratchDirectory(database.spark) as scratch:
            fact_table.append(
                join_songplays(read_batch(events_table, batch_id), scratch),
                get_batch_load_name(batch_id),
            )
        written_df = read_batch(fact_table, batch_id)
        enforce(
            [
                not_null_check(written_df, "start_time"),
                not_null_check(written_df, "userid"),
            ]
        )

    return load_batch
