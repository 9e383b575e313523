"""Streaming sources for files that arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.conform import (
    SOURCE_PATH,
    SOURCE_TEXT,
    get_accepted_records,
    conform,
    get_rejected_records,
)
from starloom.schema import Field, LoadRules, TableSpec
from starloom.sources.datasets import EVENT_DDL
from starloom.sources.records import parse_json_records
from starloom.sources.staging import JsonSource

PARSED_EVENTS = TableSpec(
    "events",
    tuple(Field(*column.split()) for column in EVENT_DDL.split(",")),
    LoadRules(unfit_numbers_as_null=True, as_written=True),
)


def read_file_stream(
    spark: SparkSession,
    directory: str,
    ddl: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files recursively from a directory using an explicit schema.

    Files must appear atomically, for example by rename. In-progress files can be hidden with a
    `_` or `.` prefix. Files are read regardless of age, so Spark tracks every path it has seen.
    """
    reader = spark.readStream.schema(ddl).format(file_format)
    reader = reader.options(recursiveFileLookup="true", maxFileAge="36500d", **options)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(directory)


def read_line_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files, with columns `file_path` and `line_text`."""
    df = read_file_stream(
        spark, directory, "value string", "text", files_per_batch, lineSep="\n"
    )
    return df.selectExpr("_metadata.file_path AS file_path", "value AS line_text")


def read_event_stream(
    spark: SparkSession, source: JsonSource, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed, uncleansed events from the JSON log files under `source.prefix`.

    IDs may be quoted or unquoted, and numbers that do not fit their type become null. Each line
    yields either an event here or a rejected record in `read_reject_stream`.
    """
    return get_accepted_records(
        _read_record_stream(spark, source, files_per_batch), PARSED_EVENTS
    )


def read_reject_stream(
    spark: SparkSession, source: JsonSource, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the path, text, reason and field of each rejected line."""
    return get_rejected_records(
        _read_record_stream(spark, source, files_per_batch), PARSED_EVENTS
    )


def read_event_and_reject_stream(
    spark: SparkSession, source: JsonSource, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per line: an event if `REJECTION` is null, otherwise a rejected record."""
    return conform(_read_record_stream(spark, source, files_per_batch), PARSED_EVENTS)


def _read_record_stream(
    spark: SparkSession, source: JsonSource, files_per_batch: int | None
) -> DataFrame:
    lines_df = read_line_stream(spark, source.prefix, files_per_batch).toDF(
        SOURCE_PATH, SOURCE_TEXT
    )
    return parse_json_records(lines_df, source.paths(spark, PARSED_EVENTS))
