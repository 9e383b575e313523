"""Load a fact or dimension table from a DataFrame or SQL query. Columns are matched by position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.quality.checks import enforce, has_rows
from starloom.storage.database import Database
from starloom.storage.table import Table


def load_table(
    table: Table,
    rows: DataFrame,
    append: bool = True,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Append `rows` to the table, or overwrite it if `append` is false. Rows are not deduplicated.

    Passing a load ID as `load` makes an append idempotent: a completed load is skipped.
    """
    if not append:
        table.replace(rows, strict)
    elif load is None or not table.has_load(load):
        table.append(rows, load, strict)


def load_from_sql(
    database: Database,
    table: str,
    query: str,
    append: bool = True,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Run `load_table` on a SELECT over the database's tables, which may include the target."""
    load_table(database[table], database.sql(query), append, load, strict)


def load_dimension_checked(
    table: Table,
    rows: DataFrame,
    append: bool = True,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Run `load_table`, then raise `CheckFailed` if the stored table is empty."""
    load_table(table, rows, append, load, strict)
    # Coalesce so a single task stops at the first row. A limit alone would launch a task per split.
    enforce(
        [has_rows(table.read().coalesce(1).limit(1), f"{table.spec.name}_has_rows")]
    )
