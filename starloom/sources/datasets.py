"""Readers for the Parquet datasets in a data directory, each at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

EVENT_DDL = (
    "artist string, auth string, firstname string, gender string, iteminsession bigint, "
    "lastname string, length double, level string, location string, method string, page string, "
    "registration double, sessionid bigint, song string, status bigint, ts bigint, "
    "useragent string, userid string"
)
SONG_DDL = (
    "num_songs bigint, artist_id string, artist_name string, artist_latitude double, "
    "artist_longitude double, artist_location string, song_id string, title string, "
    "duration double, year bigint"
)
LINE_DDL = "file_path string, line_no bigint, line_text string"


def _read_dataset(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{data_dir}/{name}.parquet")


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed but uncleansed app events, each with its source file."""
    return _read_dataset(
        spark, data_dir, "activity_log", f"log_file string, {EVENT_DDL}"
    )


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed but uncleansed song records, one per source file."""
    return _read_dataset(
        spark, data_dir, "song_catalog", f"song_file string, {SONG_DDL}"
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of JSON log files."""
    return _read_dataset(spark, data_dir, "log_lines", LINE_DDL)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of delimited log and catalog exports."""
    return _read_dataset(spark, data_dir, "export_lines", LINE_DDL)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed song files that were delivered after the catalog."""
    ddl = "file_path string, modified_at timestamp_ntz, file_text string"
    return _read_dataset(spark, data_dir, "song_files", ddl)


def prior_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users dimension written by previous append-mode runs."""
    ddl = "user_id string, first_name string, last_name string, gender string, level string"
    return _read_dataset(spark, data_dir, "prior_users", ddl)


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested load runs."""
    ddl = "run_id bigint, execution_date timestamp_ntz, run_kind string"
    return _read_dataset(spark, data_dir, "scheduled_runs", ddl)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined quality checks without validating them."""
    ddl = (
        "check_id bigint, suite string, target_table string, metric string, "
        "target_column string, comparison string, threshold bigint"
    )
    return _read_dataset(spark, data_dir, "quality_checks", ddl)
