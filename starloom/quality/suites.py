"""Run data quality check suites that are defined in a table rather than in code."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.literals import create_literal_df
from starloom.quality.checks import COMPARISONS, CheckFailed, CheckResult
from starloom.schema import sql_string_literal, quoted
from starloom.session import run_concurrently

_AGGREGATES = {
    "rows": "count(*)",
    "nulls": "count_if({column} IS NULL)",
    "distinct": "count(DISTINCT {column})",
}


class _Metric(NamedTuple):
    """A metric that checks can reference. Row counts use an empty string as target_column."""

    target_table: str
    metric: str
    target_column: str

    @property
    def aggregate(self) -> str:
        return _AGGREGATES[self.metric].format(column=quoted(self.target_column))


_METRIC_COLUMNS = list(_Metric._fields)
_METRIC_DDL = ", ".join(f"{column} string" for column in _METRIC_COLUMNS)


def evaluate_suites(
    definitions: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check with its check_id, suite, observed, passed and reached.

    A definition specifies a target_table, a metric (rows, or nulls or distinct of a target_column),
    a comparison and a threshold. A check that references anything unknown fails with a null
    observed value. A check is reached if all checks in its suite with a smaller check_id passed.
    """
    target_column = F.expr("IF(metric = 'rows', '', target_column)")
    checks = definitions.withColumn("target_column", target_column)
    observed = F.col("observed")
    threshold = F.col("threshold")
    comparison = F.col("comparison")
    is_comparable = comparison.isin(*COMPARISONS) & threshold.isNotNull()
    comparison_exprs = [
        F.when(comparison == name, compare(observed, threshold))
        for name, compare in COMPARISONS.items()
    ]
    results = (
        checks.join(
            _compute_requested_metrics(checks.filter(is_comparable), tables),
            _METRIC_COLUMNS,
            "left",
        )
        .withColumn("observed", F.when(is_comparable, observed))
        .withColumn("passed", F.coalesce(*comparison_exprs, F.lit(False)))
    )
    first_failures = (
        results.filter("NOT passed")
        .groupBy("suite")
        .agg(F.min("check_id").alias("stop"))
    )
    return results.join(first_failures, "suite", "left").selectExpr(
        "check_id",
        "suite",
        "observed",
        "passed",
        "stop IS NULL OR check_id <= stop AS reached",
    )


def enforce_suite(results: DataFrame, suite: str) -> None:
    """Raise `CheckFailed` for a suite's first failed check. A suite without checks passes."""
    failure = results.filter(
        f"suite = {sql_string_literal(suite)} AND reached AND NOT passed"
    ).first()
    if failure is not None:
        name = f"{failure.check_id} of suite {suite}"
        raise CheckFailed([CheckResult(name, failure.observed, passed=False)])


def _compute_requested_metrics(
    checks: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each requested metric once. The table schemas bound the number of metrics."""
    spark = checks.sparkSession
    available_metrics = create_literal_df(
        spark, _iter_available_metrics(tables), _METRIC_DDL
    )
    # A table's row and null counts share a scan. Each distinct count scans its column separately,
    # because combining several in one aggregation would replicate every row once per count.
    metrics_by_scan = defaultdict(list)
    for metric in map(
        _Metric._make,
        available_metrics.join(checks, _METRIC_COLUMNS, "left_semi").collect(),
    ):
        metrics_by_scan[
            metric if metric.metric == "distinct" else metric.target_table
        ].append(metric)
    results = run_concurrently(
        spark,
        *(
            partial(_collect_metric_values, tables, metrics)
            for metrics in metrics_by_scan.values()
        ),
    )
    rows = (row for result in results for row in result)
    return create_literal_df(spark, rows, f"{_METRIC_DDL}, observed bigint")


def _iter_available_metrics(tables: Mapping[str, DataFrame]) -> Iterator[_Metric]:
    for table_name, df in tables.items():
        yield _Metric(table_name, "rows", "")
        for column in df.columns:
            yield _Metric(table_name, "nulls", column)
            yield _Metric(table_name, "distinct", column)


def _collect_metric_values(
    tables: Mapping[str, DataFrame], measures: Sequence[_Metric]
) -> list[tuple]:
    df = tables[measures[0].target_table]
    values = df.selectExpr(*(metric.aggregate for metric in measures)).first()
    return [(*metric, value) for metric, value in zip(measures, values)]
