"""Define and enforce data quality checks that compare a metric with a constant."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DataError
from starloom.schema import quoted

# Supported comparison operators. They work on both Python values and Columns.
COMPARISONS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
    "eq": operator.eq,
}

SqlRunner = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check that compares an observed metric with a constant.

    Attributes:
        name: Name used in reports and error messages.
        sql: A query whose first row and column hold the metric, or an aggregate expression if
            `rows` is set.
        comparison: A key of `COMPARISONS`, validated on construction.
        value: The right-hand operand of the comparison.
        rows: The DataFrame to aggregate. A suite's checks on the same DataFrame share one scan.
    """

    name: str
    sql: str
    comparison: str
    value: Any
    rows: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"Check {self.name}: {self.comparison!r} is none of {', '.join(COMPARISONS)}"
            )


@dataclass(frozen=True)
class CheckResult:
    """A check's observed value and outcome. An empty result or a null value always fails."""

    name: str
    observed: Any
    passed: bool


class CheckFailed(DataError):
    """Raised when an enforced check fails. The failed check is the last item in `results`."""

    def __init__(self, results: Sequence[CheckResult]) -> None:
        super().__init__(
            f"Check {results[-1].name} failed: observed {results[-1].observed}"
        )
        self.results = list(results)


def has_rows(df: DataFrame, name: str = "has_rows") -> Check:
    """Build a check that the DataFrame is not empty."""
    return Check(name, "count(*)", "gt", 0, df)


def not_null_check(df: DataFrame, column: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(f"null_{column}", f"count_if({quoted(column)} IS NULL)", "eq", 0, df)


def run_checks(
    checks: Sequence[Check], run_sql: SqlRunner | None = None
) -> Iterator[CheckResult]:
    """Evaluate the checks lazily and yield their results in order.

    Queries run through `run_sql` (e.g. `Database.sql`), defaulting to the active SparkSession.
    """
    metric_cache: dict[tuple[DataFrame, str], Any] = {}
    for check in checks:
        if check.rows is None:
            first_row = (run_sql or SparkSession.active().sql)(check.sql).first()
            observed = None if first_row is None else first_row[0]
        else:
            if (check.rows, check.sql) not in metric_cache:
                metric_cache |= _compute_metrics(check.rows, checks)
            observed = metric_cache[check.rows, check.sql]
        passed = observed is not None and COMPARISONS[check.comparison](
            observed, check.value
        )
        yield CheckResult(check.name, observed, passed)


def enforce(
    checks: Sequence[Check], run_sql: SqlRunner | None = None
) -> list[CheckResult]:
    """Run checks in order and raise `CheckFailed` on the first failure. An empty suite passes."""
    results = []
    for result in run_checks(checks, run_sql):
        results.append(result)
        if not result.passed:
            raise CheckFailed(results)
    return results


def _compute_metrics(
    df: DataFrame, checks: Sequence[Check]
) -> dict[tuple[DataFrame, str], Any]:
    agg_exprs = [check.sql for check in checks if check.rows is df]
    values = df.selectExpr(*agg_exprs).first()
    return {(df, expr): value for expr, value in zip(agg_exprs, values)}
