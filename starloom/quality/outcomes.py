"""Load reconciliation: count every input row as either stored or rejected with a reason."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schema import sql_string_literal
from starloom.storage.table import LOAD_COLUMN, Table


def summarize_load_outcomes(tables: Iterable[Table]) -> DataFrame:
    """Return the row_count per table_name, load, outcome and invalid field.

    The outcome is 'stored' or the rejection reason. No data columns of the stored rows are read.
    """
    outcomes = reduce(DataFrame.union, map(_get_table_outcomes, tables))
    return outcomes.groupBy(*outcomes.columns).agg(F.expr("count(*) AS row_count"))


def _get_table_outcomes(table: Table) -> DataFrame:
    stored = table.read_with_loads().selectExpr(LOAD_COLUMN, "'stored'", "NULL")
    outcomes = (
        table.rejects()
        .selectExpr(LOAD_COLUMN, "reason AS outcome", "field")
        .union(stored)
    )
    return outcomes.selectExpr(
        f"{sql_string_literal(table.spec.name)} AS table_name", "*"
    )
