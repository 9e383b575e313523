"""Compare a Spark result with a DuckDB query over the same data directory."""

import math
from collections import Counter
from pathlib import Path

import duckdb

DATASETS = (
    "activity_log",
    "song_catalog",
    "log_lines",
    "song_files",
    "export_lines",
    "prior_users",
    "scheduled_runs",
    "quality_checks",
)

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, query):
    """Register the datasets in `data_dir` as DuckDB views, run `query` and return its rows."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(query).fetchall()


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset in which NaN values compare equal."""
    if not isinstance(rows, list):
        rows = rows.collect()
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected, such as {list(extra)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df, data_dir, query):
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query."""
    duckdb_schema = run_sql(data_dir, f"DESCRIBE {query}")
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, run_sql(data_dir, query))
