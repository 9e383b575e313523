"""Use a file inventory to determine what a prefix, glob pattern or scheduled run would read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.events import IS_PLAY
from starloom.schema import sql_string_literal, quoted

# Maps each strftime directive allowed in key templates to a Spark function and zero-padded width.
_DATE_DIRECTIVES = {
    "%Y": ("year", 4),
    "%m": ("month", 2),
    "%d": ("day", 2),
    "%j": ("dayofyear", 3),
    "%H": ("hour", 2),
    "%M": ("minute", 2),
    "%S": ("second", 2),
}


def select_files(
    files_df: DataFrame, prefixes: Sequence[str] = (), patterns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per selector and matching file: selector, file_path and size_bytes.

    A prefix matches every path that starts with it. A pattern must match the whole path, with `*`
    matching any sequence of characters except a slash. All selectors share one scan.
    """
    predicates = [
        (prefix, f"startswith(file_path, {sql_string_literal(prefix)})")
        for prefix in prefixes
    ]
    predicates += [
        (pattern, f"file_path RLIKE {sql_string_literal(_glob_to_regex(pattern))}")
        for pattern in patterns
    ]
    matches_sql = ", ".join(
        f"IF({predicate}, {sql_string_literal(selector)}, NULL)"
        for selector, predicate in predicates
    )
    return files_df.selectExpr(
        f"explode(CAST(array({matches_sql}) AS array<string>)) AS selector",
        "file_path",
        "CAST(octet_length(file_text) AS BIGINT) AS size_bytes",
    ).dropna(subset="selector")


def render_key_template(template: str) -> Column:
    """Build a column equivalent to `template.format(**row)` for plain and date-formatted fields."""
    parts = []
    for literal, column, date_format, _ in Formatter().parse(template):
        parts.append(sql_string_literal(literal))
        if column and date_format:
            parts += [
                _date_part_sql(quoted(column), part)
                for part in re.split("(%.)", date_format)
            ]
        elif column:
            parts.append(f"CAST({quoted(column)} AS STRING)")
    return F.expr(f"concat({', '.join(parts)})")


def compute_slice_sizes(
    runs_df: DataFrame, log_df: DataFrame, key_template: str
) -> DataFrame:
    """Return each run's input key with the file, event and play counts under that prefix.

    The log is aggregated by file and then by key, so runs that share a key add no extra cost.
    Truncating each path to the few distinct key lengths turns the prefix match into an
    equi-join.
    """
    run_keys_df = runs_df.select(
        "run_id", render_key_template(key_template).alias("input_key")
    )
    key_lengths = run_keys_df.agg(F.collect_set(F.length("input_key"))).scalar()
    file_stats_df = log_df.groupBy("log_file").agg(
        F.expr("count(*) AS events"), F.expr(f"count_if({IS_PLAY}) AS plays")
    )
    slice_stats_df = (
        file_stats_df.withColumn("key_length", F.explode(key_lengths))
        .filter("length(log_file) >= key_length")
        .groupBy(F.expr("left(log_file, key_length) AS input_key"))
        .agg(
            F.count("*").alias("files"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
        )
    )
    run_stats_df = run_keys_df.join(slice_stats_df, "input_key", "left").fillna(
        0, ["files", "events", "plays"]
    )
    return run_stats_df.select("run_id", "input_key", "files", "events", "plays")


def _glob_to_regex(pattern: str) -> str:
    return r"\A" + "[^/]*".join(map(re.escape, pattern.split("*"))) + r"\z"


def _date_part_sql(column: str, part: str) -> str:
    if not part.startswith("%"):
        return sql_string_literal(part)
    if part not in _DATE_DIRECTIVES:
        raise ValueError(
            f"Key templates support {' '.join(_DATE_DIRECTIVES)}, not {part}"
        )
    function, width = _DATE_DIRECTIVES[part]
    return f"lpad(CAST({function}({column}) AS STRING), {width}, '0')"
