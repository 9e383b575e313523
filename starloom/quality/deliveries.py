"""Log ingestion audits: load errors and late-arriving, duplicate or missing events."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_ms_to_date
from starloom.operators.conform import SOURCE_PATH, SOURCE_TEXT, get_rejected_records
from starloom.operators.sequences import with_previous
from starloom.plans.events import EVENT_DEDUP_COLUMNS, LOG_KEYS
from starloom.plans.gated import EXACT_STAGING_EVENTS
from starloom.schema import BIGINT, Field, TableSpec
from starloom.sources.records import parse_json_records, key_path

LOAD_ERRORS = TableSpec(
    "log_load_errors",
    (
        Field("file_path"),
        Field("line_no", BIGINT),
        Field("reason"),
        Field("field"),
        Field("line_text"),
    ),
)

# Name the staging columns after their JSON keys so errors are easy to trace to the source line.
_LOG_RECORD = TableSpec(
    "log_record",
    tuple(
        replace(field, name=key)
        for field, key in zip(EXACT_STAGING_EVENTS.fields, LOG_KEYS)
    ),
)

_EVENT_NUMBERS_PER_BUCKET = 10_000


def find_load_errors(lines_df: DataFrame) -> DataFrame:
    """Return a `LOAD_ERRORS` row for each raw log line that a strict load would reject."""
    raw_df = lines_df.selectExpr(
        f"file_path AS {SOURCE_PATH}", f"line_text AS {SOURCE_TEXT}", "line_no"
    )
    parsed_df = parse_json_records(raw_df, [key_path(key) for key in LOG_KEYS])
    return get_rejected_records(parsed_df, _LOG_RECORD, keep=["line_no"]).selectExpr(
        "path AS file_path", "line_no", "reason", "field", "text AS line_text"
    )


def audit_late_arrivals(log_df: DataFrame) -> DataFrame:
    """Count rows, new events and duplicates by arrival date and event date.

    The arrival date is the file name prefix. An event counts as new in the first file it is in.
    """
    event_day = epoch_ms_to_date("ts").alias("event_day")
    first_seen_df = log_df.groupBy(*EVENT_DEDUP_COLUMNS).agg(
        F.expr("min(log_file) AS log_file")
    )
    flagged_df = log_df.selectExpr(
        "log_file", "ts", "1 AS delivered", "0 AS new"
    ).union(first_seen_df.selectExpr("log_file", "ts", "0 AS delivered", "1 AS new"))
    file_counts_df = flagged_df.groupBy("log_file", event_day).agg(
        F.expr("sum(delivered) AS delivered"), F.expr("sum(new) AS new")
    )
    date_prefix_sql = (
        r"regexp_substr(substring_index(log_file, '/', -1), r'^\d{4}-\d{2}-\d{2}')"
    )
    file_day = F.expr(f"try_cast({date_prefix_sql} AS DATE) AS file_day")
    daily_counts_df = file_counts_df.groupBy(file_day, "event_day").agg(
        F.expr("sum(delivered) AS row_count"), F.expr("sum(new) AS new_events")
    )
    return daily_counts_df.selectExpr(
        "file_day",
        "event_day",
        "datediff(file_day, event_day) AS days_late",
        "row_count",
        "new_events",
        "row_count - new_events AS repeats",
    )


def find_sequence_gaps(log_df: DataFrame) -> DataFrame:
    """Return the missing ranges in each session's zero-based `iteminsession` sequence."""
    sequence_df = log_df.filter("sessionid IS NOT NULL AND iteminsession >= 0")
    sequence_df = with_previous(
        sequence_df.select("sessionid", "iteminsession").distinct(),
        keys=["sessionid"],
        order=["iteminsession"],
        value=F.col("iteminsession"),
        name="previous",
        span=_EVENT_NUMBERS_PER_BUCKET,
    )
    gaps_df = sequence_df.withColumn("gap_start", F.expr("coalesce(previous + 1, 0)"))
    return gaps_df.filter("gap_start < iteminsession").selectExpr(
        "sessionid",
        "gap_start",
        "iteminsession - 1 AS gap_end",
        "iteminsession - gap_start AS missing",
    )
