"""Predefined staging and input inspection queries over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import warehouse
from starloom.sources import datasets
from starloom.sources.inference import infer_fields
from starloom.sources.inventory import select_files, compute_slice_sizes
from starloom.sources.staging import ParsedSource, stage
from starloom.storage.table import create_scratch_table

MONTHLY_LOG_KEY = "log_data/{execution_date:%Y/%m}"

# Song catalog input paths used by the jobs: the full catalog and a small subset.
CATALOG_PREFIXES = ("song_data", "song_data/A/A/A")
CATALOG_PATTERNS = ("song_data/*/*/*/*.json", "song_data/A/A/*/*.json")


def stage_log_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log as the warehouse stages it: blanks nulled, strings truncated, values cast."""
    staging_table = create_scratch_table(spark, warehouse.STAGING_EVENTS)
    stage(
        staging_table, ParsedSource(datasets.activity_log(spark, data_dir), "log_file")
    )
    return staging_table.read()


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level key in the raw log with its type and its record and non-null counts."""
    return infer_fields(datasets.log_lines(spark, data_dir), "line_text")


def select_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song files matched by each standard catalog prefix and glob pattern."""
    return select_files(
        datasets.song_files(spark, data_dir), CATALOG_PREFIXES, CATALOG_PATTERNS
    )


def run_slice_sizes(
    spark: SparkSession, data_dir: str, key_template: str = MONTHLY_LOG_KEY
) -> DataFrame:
    """Count the log files, events and plays that each scheduled run would read."""
    runs_df = datasets.scheduled_runs(spark, data_dir)
    log_df = datasets.activity_log(spark, data_dir)
    return compute_slice_sizes(runs_df, log_df, key_template)
