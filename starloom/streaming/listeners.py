"""Streams that maintain each user's current attributes and listening sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import MINUTE_MS, epoch_ms_to_timestamp, floor_to
from starloom.maintenance.users import USERS, get_latest_states, get_user_states
from starloom.operators.narrowing import prune_stored_rows
from starloom.plans.events import filter_timed_listener_plays
from starloom.schema import BIGINT, INT, TIMESTAMP, Field, TableSpec
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN, Table
from starloom.streaming.runner import (
    StreamRun,
    get_batch_load_name,
    read_previous_batches,
)

CURRENT_USERS = TableSpec(
    "current_users",
    (*USERS.fields, Field("first_seen", TIMESTAMP), Field("last_seen", TIMESTAMP)),
)
# Session changelog: change = 1 inserts a session, and -1 retracts one that has been superseded.
SESSION_CHANGES = TableSpec(
    "session_changes",
    (
        Field("user_id", BIGINT),
        Field("first_ts", BIGINT),
        Field("last_ts", BIGINT),
        Field("plays", BIGINT),
        Field("change", INT),
    ),
)

_SESSION_COLUMNS = ["user_id", "first_ts", "last_ts", "plays"]
_SESSION_GAP_MS = 30 * MINUTE_MS


def start_current_users(
    log: DataFrame, table: Table, run: StreamRun, buckets: int = 32
) -> StreamingQuery:
    """Maintain one row per user in a `CURRENT_USERS` table, even with out-of-order events.

    The table is hash-partitioned by user ID into `buckets` loads. The bucket count must not change
    for the lifetime of the table.
    """
    required_columns = ("userid", "ts", "firstname", "lastname", "gender", "level")
    return run.start_events(
        log, required_columns, partial(upsert_current_users, table, buckets)
    )


def upsert_current_users(
    table: Table, buckets: int, batch: DataFrame, batch_id: int
) -> None:
    """Upsert a batch's user states by event time, so late events never overwrite newer state.

    Only the buckets containing the batch's users are read and rewritten.
    """
    bucket_col = F.expr(
        f"concat('bucket', pmod(xxhash64(user_id), {buckets})) AS {LOAD_COLUMN}"
    )
    updates_df = get_user_states(batch).select(
        *USERS.columns,
        epoch_ms_to_timestamp("first_ts").alias("first_seen"),
        epoch_ms_to_timestamp("last_ts").alias("last_seen"),
    )
    timestamp_aggs = F.expr("min(first_seen) AS first_seen"), F.expr(
        "max(last_seen) AS last_seen"
    )
    with ScratchDirectory(batch.sparkSession) as scratch:
        updates_df = scratch.materialize(updates_df)
        affected_buckets = [
            load_name
            for (load_name,) in updates_df.select(bucket_col).distinct().collect()
        ]
        combined_df = (
            table.read_with_loads(affected_buckets).drop(LOAD_COLUMN).union(updates_df)
        )
        latest_df = get_latest_states(combined_df, "last_seen", *timestamp_aggs).select(
            "*", bucket_col
        )
        table.replace_scattered_loads(latest_df, affected_buckets)


def start_listening_sessions(
    log: DataFrame, changes: Table, run: StreamRun
) -> StreamingQuery:
    """Sessionize each user's plays, ending a session after more than 30 minutes of inactivity.

    A late play may extend an existing session or merge two. To avoid rewriting history, each batch
    appends only its changes to a `SESSION_CHANGES` table, which `get_listening_sessions` reads.
    """

    def sessionize_batch(events_df: DataFrame, batch_id: int) -> None:
        plays_df = filter_timed_listener_plays(events_df).select("user_id", "ts")
        append_session_changes(changes, plays_df, batch_id)

    return run.start_events(log, ("page", "userid", "ts"), sessionize_batch)


def append_session_changes(changes: Table, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of (user_id, ts) rows into adjacent sessions and append the net changes."""
    # Plays in the same half hour always share a session, so pre-aggregate them to at most 48 rows
    # per user per day.
    half_hourly_df = batch.groupBy("user_id", floor_to("ts", _SESSION_GAP_MS)).agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(*) AS plays"),
    )
    history_df = read_previous_batches(changes, batch_id)
    existing_df = _get_current_sessions(
        prune_stored_rows(
            history_df, batch, ["user_id"], _SESSION_GAP_MS, ("first_ts", "last_ts")
        )
    )
    merged_df = _merge_adjacent_sessions(
        existing_df.union(half_hourly_df.select(*_SESSION_COLUMNS))
    )
    net_changes_df = _compute_net_changes(
        merged_df.selectExpr("*", "1 AS change").union(
            existing_df.selectExpr("*", "-1")
        )
    )
    changes.append(net_changes_df, get_batch_load_name(batch_id))


def get_listening_sessions(changes: Table) -> DataFrame:
    """Return current sessions, including open ones: user_id, started_at, last_play_at, plays."""
    return _get_current_sessions(changes.read()).select(
        "user_id",
        epoch_ms_to_timestamp("first_ts").alias("started_at"),
        epoch_ms_to_timestamp("last_ts").alias("last_play_at"),
        "plays",
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_SESSION_COLUMNS)
        .agg(F.expr("sum(change) AS change"))
        .filter("change <> 0")
    )


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    return _compute_net_changes(changes).select(*_SESSION_COLUMNS)


def _merge_adjacent_sessions(sessions_df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY user_id ORDER BY first_ts, last_ts"
    max_previous_end = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions_df.selectExpr(
            "*", f"first_ts - {max_previous_end} > {_SESSION_GAP_MS} AS follows_pause"
        )
        .selectExpr("*", f"count_if(follows_pause) OVER ({window_spec}) AS session")
        .groupBy("user_id", "session")
        .agg(
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("sum(plays) AS plays"),
        )
        .select(*_SESSION_COLUMNS)
    )
