"""Stateful streaming aggregations that upsert each batch's updated totals into a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import HOUR_MS, epoch_ms_to_timestamp, floor_to_sql
from starloom.operators.conform import SOURCE_FAULT
from starloom.plans.events import IS_PLAY
from starloom.schema import BIGINT, BOOLEAN, TIMESTAMP, Field, TableSpec
from starloom.sources.records import json_string, json_value, with_json_object
from starloom.storage.table import Table
from starloom.streaming.runner import StreamRun

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    (
        Field("hour_start", TIMESTAMP),
        Field("level"),
        Field("events", BIGINT),
        Field("plays", BIGINT),
        Field("errors", BIGINT),
    ),
)
FILE_CHECKS = TableSpec(
    "file_checks",
    (
        Field("file_path"),
        Field("line_count", BIGINT),
        Field("malformed", BIGINT),
        Field("plays", BIGINT),
        Field("missing_ts", BIGINT),
        Field("missing_user", BIGINT),
        Field("passed", BOOLEAN),
    ),
)


def start_hourly_plays(log: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Maintain `HOURLY_PLAYS` event, play and error counts by event hour and subscription level."""
    hour_start = epoch_ms_to_timestamp(floor_to_sql("ts", HOUR_MS)).alias("hour_start")
    hourly_groups = log.filter("ts IS NOT NULL").groupBy(hour_start, "level")
    totals_df = hourly_groups.agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if({IS_PLAY}) AS plays"),
        F.expr("count_if(status >= 400) AS errors"),
    )
    return run.start_totals(totals_df, partial(_upsert_hourly_plays, table))


def start_file_checks(lines: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Maintain a `FILE_CHECKS` table of data quality results per raw log file as lines arrive.

    A file passes if it has plays, no malformed lines, and no plays missing a timestamp or user ID.
    """
    records_df = with_json_object(lines, "line_text").select(
        "file_path",
        SOURCE_FAULT,
        json_string("page").alias("page"),
        json_value("ts").cast("string").alias("ts"),
        json_value("userId").cast("string").alias("userid"),
    )
    totals_df = records_df.groupBy("file_path").agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"count_if({SOURCE_FAULT} = 'malformed') AS malformed"),
        F.expr(f"count_if({IS_PLAY}) AS plays"),
        F.expr(f"count_if({IS_PLAY} AND coalesce(ts, '') = '') AS missing_ts"),
        F.expr(f"count_if({IS_PLAY} AND coalesce(userid, '') = '') AS missing_user"),
    )
    return run.start_totals(totals_df, partial(_upsert_file_checks, table))


def newest_totals(table: Table, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the stored totals with `updates` and return the latest totals for each key.

    Totals never decrease, so the maximum is the latest value, even when a batch is replayed.
    """
    max_aggs = (
        F.expr(f"max({column}) AS {column}")
        for column in updates.columns
        if column not in keys
    )
    return (
        table.read()
        .select(*updates.columns)
        .union(updates)
        .groupBy(*keys)
        .agg(*max_aggs)
    )


def _upsert_hourly_plays(table: Table, updates: DataFrame, batch_id: int) -> None:
    table.replace(newest_totals(table, updates, ["hour_start", "level"]))


def _upsert_file_checks(table: Table, updates: DataFrame, batch_id: int) -> None:
    passed = F.expr("plays > 0 AND malformed + missing_ts + missing_user = 0")
    table.replace(
        newest_totals(table, updates, ["file_path"]).withColumn("passed", passed)
    )
