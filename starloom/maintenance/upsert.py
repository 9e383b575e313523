"""Upserts into tables that are small enough to rewrite, such as dimensions and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.joins import salted_join
from starloom.storage.scratch import materialize
from starloom.storage.table import Table


def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> None:
    """Insert `updates`, replacing all existing rows with matching keys. Keys must not be null.

    The upsert is idempotent, and a failure leaves the existing rows intact.
    """
    unchanged = salted_join(table.read(), updates.select(*keys), keys, "left_anti")
    table.replace(unchanged.unionByName(updates).select(*table.spec.columns))


def upsert_with_actions(
    table: Table, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `upsert` and return the table's rows with an `action` column.

    The action is 'inserted', 'updated' or 'kept'. It describes this upsert and is not persisted.
    """
    existing_keys = table.read().selectExpr(*keys, "'updated' AS action").distinct()
    changes = materialize(
        updates.join(existing_keys, list(keys), "left").fillna({"action": "inserted"})
    )
    upsert(table, changes.drop("action"), keys)
    with_actions = salted_join(
        table.read(), changes.select(*keys, "action"), keys, "left"
    )
    return with_actions.fillna({"action": "kept"}).select(*table.spec.columns, "action")
