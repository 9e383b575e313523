"""SCD Type 1 and Type 2 users dimensions, in which each play joins to exactly one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_ms_to_timestamp
from starloom.maintenance.upsert import upsert_with_actions
from starloom.operators.sequences import with_next, with_row_number, with_previous
from starloom.plans.events import filter_timed_listener_events, filter_valid_level
from starloom.schema import BIGINT, BOOLEAN, INT, TIMESTAMP, Field, TableSpec
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import Table

USERS = TableSpec(
    "users",
    (
        Field("user_id", BIGINT, required=True, digits_only=True),
        Field("first_name"),
        Field("last_name"),
        Field("gender"),
        Field("level"),
    ),
)
LEVEL_HISTORY = TableSpec(
    "user_level_history",
    (
        Field("user_id", BIGINT),
        Field("version", INT),
        Field("level"),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
        Field("is_current", BOOLEAN),
    ),
)


def get_user_states(log: DataFrame) -> DataFrame:
    """Return each listener's distinct attribute combinations with their first_ts and last_ts."""
    attributes = filter_timed_listener_events(log).selectExpr(
        "user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts",
    )
    return attributes.groupBy(*USERS.columns).agg(
        F.expr("min(ts) AS first_ts"), F.expr("max(ts) AS last_ts")
    )


def get_latest_states(
    states: DataFrame, ts_column: str, *aggregates: Column
) -> DataFrame:
    """Return each listener's latest attributes by `ts_column`, followed by the `aggregates`.

    Ties are broken by greatest level, last name, first name and gender, so the result does not
    depend on event arrival order.
    """
    latest = F.expr(
        f"max(struct({ts_column}, level, last_name, first_name, gender)) AS latest"
    )
    listeners = states.groupBy("user_id").agg(latest, *aggregates)
    attributes = (f"latest.{column}" for column in USERS.columns[1:])
    return listeners.select("user_id", *attributes, *listeners.columns[2:])


def upsert_users(users: Table, log: DataFrame) -> DataFrame:
    """Upsert each listener's latest attributes and return all users with an `action` column."""
    return upsert_with_actions(
        users, get_latest_states(get_user_states(log), "last_ts"), ["user_id"]
    )


def replace_level_history(history: Table, log: DataFrame) -> None:
    """Rebuild each listener's subscription level history as [valid_from, valid_to) periods.

    If both levels occur at the same timestamp, paid takes precedence. A shared account may change
    level on almost every event, so no step puts all of a listener's events or periods in one task.
    """
    partition_by, order_by = ["user_id"], ["ts"]
    grouped_events = filter_valid_level(filter_timed_listener_events(log)).groupBy(
        "user_id", "ts"
    )
    levels = grouped_events.agg(F.expr("bool_or(level = 'paid') AS paid"))
    levels = with_previous(levels, partition_by, order_by, F.col("paid"), "paid_before")
    with ScratchDirectory(history.spark) as scratch:
        changes = scratch.materialize(levels.filter("NOT (paid <=> paid_before)"))
        periods = with_next(changes, partition_by, order_by, F.col("ts"), "next_ts")
        history.replace(
            with_row_number(periods, partition_by, order_by, "version").select(
                "user_id",
                "version",
                F.expr("IF(paid, 'paid', 'free') AS level"),
                epoch_ms_to_timestamp("ts").alias("valid_from"),
                epoch_ms_to_timestamp("next_ts").alias("valid_to"),
                F.isnull("next_ts").alias("is_current"),
            )
        )
