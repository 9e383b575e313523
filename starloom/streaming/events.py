"""Streaming deduplication and error-to-play joins that use stored events as their state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import MINUTE_MS, epoch_ms_to_timestamp
from starloom.operators.joins import distinct_anti_join, interval_join
from starloom.operators.narrowing import prune_stored_rows
from starloom.plans.events import (
    EVENT_DEDUP_COLUMNS,
    IS_PLAY,
    filter_session_events,
    plays,
)
from starloom.schema import BIGINT, TIMESTAMP, Field, TableSpec
from starloom.session import scoped_settings
from starloom.storage.days import append_by_day, collect_event_days, list_loads_for_days
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN, Table
from starloom.streaming.arrivals import PARSED_EVENTS
from starloom.streaming.runner import StreamRun, get_batch_load_name

UNIQUE_EVENTS = TableSpec("unique_events", PARSED_EVENTS.fields)
PLAYS_AND_ERRORS = TableSpec(
    "plays_and_errors",
    (
        Field("sessionid", BIGINT),
        Field("ts", BIGINT),
        Field("page"),
        Field("artist"),
        Field("song"),
        Field("status", BIGINT),
    ),
)
ERRORS_AFTER_PLAYS = TableSpec(
    "errors_after_plays",
    (
        Field("sessionid", BIGINT),
        Field("play_time", TIMESTAMP),
        Field("error_time", TIMESTAMP),
        Field("artist"),
        Field("song"),
        Field("status", BIGINT),
    ),
)

_IS_ERROR = "page = 'Error'"
_ERROR_WINDOW_MS = 5 * MINUTE_MS
# With compression, a large burst of identical errors would look small enough to broadcast.
_UNCOMPRESSED_SETTINGS = {
    "spark.sql.parquet.compression.codec": "none",
    "parquet.enable.dictionary": "false",
}


def start_unique_events(log: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Deduplicate events into a `UNIQUE_EVENTS` table, no matter how late duplicates arrive."""
    return run.start_events(log, EVENT_DEDUP_COLUMNS, partial(append_new_events, table))


def append_new_events(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Append the distinct events of a micro-batch that did not appear in earlier batches.

    Duplicates share the same `ts`, so only stored events from the batch's days are read.
    """
    days = collect_event_days(batch)
    load_name = get_batch_load_name(batch_id)
    existing_df = table.read_with_loads(
        list_loads_for_days(table, days, before=load_name)
    )
    new_df = distinct_anti_join(
        batch.select(*EVENT_DEDUP_COLUMNS), existing_df, along="ts"
    )
    append_by_day(table, new_df, days, load_name, scattered=False)


def start_errors_after_plays(
    log: DataFrame, pairs: Table, seen: Table, run: StreamRun
) -> StreamingQuery:
    """Join each error to its session's plays in the prior five minutes, in any arrival order.

    `pairs` is the `ERRORS_AFTER_PLAYS` output table. `seen` is the `PLAYS_AND_ERRORS` state table.
    """

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        relevant_df = filter_session_events(events_df).filter(
            f"{IS_PLAY} OR {_IS_ERROR}"
        )
        append_new_pairs(pairs, seen, relevant_df, batch_id)

    return run.start_events(log, seen.spec.columns, process_batch)


def append_new_pairs(
    pairs: Table, seen: Table, batch: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch to the state table and append play-error pairs where either side is new."""
    load_name = get_batch_load_name(batch_id)
    append_by_day(seen, batch, collect_event_days(batch), load_name)
    window_loads = list_loads_for_days(
        seen, collect_event_days(batch, _ERROR_WINDOW_MS), before=load_name
    )
    new_df = batch.selectExpr("*", "true AS is_new")
    history_df = (
        seen.read_with_loads(window_loads)
        .drop(LOAD_COLUMN)
        .selectExpr("*", "false AS is_new")
    )
    with ScratchDirectory(seen.spark) as scratch:
        errors_df = _materialize_errors(new_df.union(history_df), scratch)
        # A previously stored play can only form a new pair with a new error, and errors are rare.
        new_errors_df = errors_df.filter("is_new")
        candidate_plays_df = prune_stored_rows(
            plays(history_df), new_errors_df, ["sessionid"], _ERROR_WINDOW_MS
        )
        # A union uses its left side's SparkSession, and the stream's cannot write bucketed tables.
        pairs.append(
            _find_new_pairs(candidate_plays_df.union(new_df), errors_df, scratch),
            load_name,
        )


def _materialize_errors(events_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Materialize error events, since Spark estimates a plain filter at its full input size."""
    errors_df = events_df.filter(_IS_ERROR).select(
        "sessionid", "ts", "status", "is_new"
    )
    with scoped_settings(errors_df.sparkSession, _UNCOMPRESSED_SETTINGS):
        return scratch.materialize(errors_df)


def _find_new_pairs(
    events_df: DataFrame, errors: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    plays_df = plays(events_df).selectExpr(
        "sessionid", "ts AS play_ts", "artist", "song", "is_new"
    )
    errors_df = errors.selectExpr(
        "sessionid", "ts AS error_ts", "status", "is_new AS error_is_new"
    )
    joined_df = interval_join(
        plays_df,
        errors_df,
        ["sessionid"],
        "play_ts",
        "error_ts",
        _ERROR_WINDOW_MS,
        scratch,
    )
    return joined_df.filter("is_new OR error_is_new").select(
        "sessionid",
        epoch_ms_to_timestamp("play_ts").alias("play_time"),
        epoch_ms_to_timestamp("error_ts").alias("error_time"),
        "artist",
        "song",
        "status",
    )
