"""Tests for data quality checks, check suites and the quality gate."""

import pytest

from starloom.quality.checks import (
    COMPARISONS,
    Check,
    CheckFailed,
    enforce,
    has_rows,
    not_null_check,
    run_checks,
)
from starloom.quality.queries import check_suites
from starloom.quality.suites import enforce_suite


def test_comparisons_use_observed_value_as_left_operand(spark):
    checks = [
        Check(f"{op} {n}", "SELECT 5, 0", op, n)
        for op in COMPARISONS
        for n in (4, 5, 6)
    ]
    passed = [result.name for result in run_checks(checks) if result.passed]
    assert passed == ["gt 4", "gte 4", "gte 5", "lt 6", "lte 5", "lte 6", "eq 5"]


@pytest.mark.parametrize("query", ["SELECT 0 WHERE false", "SELECT NULL"])
def test_check_fails_on_empty_or_null_result(spark, query):
    with pytest.raises(CheckFailed, match="observed None"):
        enforce([Check("nothing", query, "lte", 0)])


def test_unknown_comparison_raises_before_query_runs():
    with pytest.raises(ValueError, match="'ne' is none of"):
        Check("odd", "SELECT * FROM nowhere", "ne", 0)


def test_enforce_fails_fast_and_reports_failed_check(spark):
    df = spark.sql("VALUES (1, NULL), (2, 'x') AS t(a, b)")
    skipped_check = Check("later", "SELECT * FROM nowhere", "eq", 0)
    with pytest.raises(CheckFailed, match="null_b failed: observed 1") as exc_info:
        enforce(
            [
                has_rows(df),
                not_null_check(df, "a"),
                not_null_check(df, "b"),
                skipped_check,
            ]
        )
    assert [result.observed for result in exc_info.value.results] == [2, 0, 1]


def test_empty_suite_passes_and_empty_table_fails(spark):
    assert enforce([]) == []
    with pytest.raises(CheckFailed):
        enforce([has_rows(spark.range(0))])


def test_enforce_suite_raises_on_first_failure(spark, sample_dir):
    results_df = check_suites(spark, sample_dir)
    enforce_suite(results_df, "arrival")
    enforce_suite(results_df, "nobody's suite")
    with pytest.raises(CheckFailed, match="240 of suite draft"):
        enforce_suite(results_df, "draft")
