"""Load a music service's logs and catalog into a star schema, or run a predefined query."""

from __future__ import annotations

import importlib
import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DataError
from starloom.jobs.backfill import backfill_songplays
from starloom.jobs.gated import DIMENSIONS, run_gated_etl
from starloom.jobs.lake import LakeEnvironment, open_lake, run_lake_etl
from starloom.jobs.loads import load_from_sql
from starloom.jobs.retry import RetryPolicy
from starloom.jobs.warehouse import run_warehouse_etl
from starloom.maintenance.files import compact, erase_listeners
from starloom.plans import gated, warehouse
from starloom.quality.checks import Check, enforce
from starloom.quality.queries import check_suites
from starloom.quality.suites import enforce_suite
from starloom.session import build_session
from starloom.sources.staging import DelimitedSource, FileSource, JsonSource
from starloom.storage.database import Database
from starloom.streaming.jobs import STREAM_NAMES, start_log_stream
from starloom.streaming.runner import HOURLY, StreamRun
from starloom.streaming.songplays import (
    create_incremental_database,
    start_incremental_songplays,
)

logger = logging.getLogger(__name__)

_VARIANTS = {"warehouse": warehouse.TABLES, "gated": gated.TABLES}
_QUERY_PACKAGES = (
    "analytics",
    "jobs",
    "maintenance",
    "models",
    "quality",
    "reports",
    "sources",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a data quality check or a strict load fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"starloom {options.command}"
    )
    try:
        options.run(spark, options)
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"starloom.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create the staging and star schema tables if they do not exist."""
    database = _open_database(spark, options)
    if options.reset:
        database.drop()
    database.create()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Show the result of a SELECT over the staging and star schema tables."""
    _open_database(spark, options).create().sql(options.select).show(truncate=False)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a table from a SELECT over the stored tables, matching columns by position."""
    database = _open_database(spark, options).create()
    append = not options.replace
    load_from_sql(
        database, options.table, options.select, append, strict=options.strict
    )


def _warehouse(spark: SparkSession, options: Namespace) -> None:
    """Clean and stage the log and song data, then append to the warehouse star schema."""
    run_warehouse_etl(
        spark, *_build_sources(options), options.output, **_get_load_options(options)
    )


def _gated(spark: SparkSession, options: Namespace) -> None:
    """Run or resume the scheduled job for one execution date."""
    dimensions_to_replace = (
        DIMENSIONS
        if options.replace_dimensions == []
        else options.replace_dimensions or ()
    )
    run_gated_etl(
        spark,
        *_build_sources(options),
        options.output,
        options.execution_date,
        run_id=options.run_id,
        append_dimensions=set(DIMENSIONS) - set(dimensions_to_replace),
        checks=_read_checks(options.checks) if options.checks else None,
        exact=options.exact,
        retry=RetryPolicy(options.retries, timedelta(minutes=options.retry_minutes)),
        **_get_load_options(options),
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the fact table for a range of months."""
    date_range = (options.start, options.end)
    job_kwargs = {"run_id": options.run_id, **_get_load_options(options)}
    backfill_songplays(
        spark, *_build_sources(options), options.output, *date_range, **job_kwargs
    )


def _incremental(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load the log files that have arrived since the last run."""
    database = create_incremental_database(spark, options.output, options.database)
    log_source = JsonSource(options.log, options.log_json_paths)
    song_source = _build_song_source(options)
    start_incremental_songplays(
        database, log_source, song_source, _build_stream_run(options)
    ).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a stream's output table from newly arrived log files."""
    log_source = JsonSource(options.log, options.log_json_paths)
    stream_run = _build_stream_run(options)
    start_log_stream(spark, options.name, log_source, options.output, stream_run).wait()


def _lake(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the data lake for the given environment and print the sample reports."""
    sections = tomllib.loads(options.config.read_text())
    environments = {
        name: LakeEnvironment(**section) for name, section in sections.items()
    }
    for name, rows in run_lake_etl(
        spark, environments, options.environment
    ).reports.items():
        print(name, *(row.asDict() for row in rows), sep="\n  ")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of any stored Parquet table."""
    compact(spark, options.table, options.rows_per_file)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase listeners from the data lake's songplays and users tables."""
    erase_listeners(
        open_lake(spark, options.output), spark.read.parquet(options.listeners)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a data directory."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(truncate=False)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Enforce a data quality check suite defined in a data directory."""
    enforce_suite(check_suites(spark, options.data_dir), options.suite)


def _check_tables(spark: SparkSession, options: Namespace) -> None:
    """Enforce SQL checks on the staging and star schema tables."""
    enforce(_read_checks(options.checks), _open_database(spark, options).create().sql)


def _read_checks(path: Path) -> list[Check]:
    return [
        Check(name, **section)
        for name, section in tomllib.loads(path.read_text()).items()
    ]


def _open_database(spark: SparkSession, options: Namespace) -> Database:
    return Database(spark, options.output, _VARIANTS[options.variant], options.database)


def _build_sources(options: Namespace) -> tuple[FileSource, FileSource]:
    if options.log_delimiter:
        log_source = DelimitedSource(
            options.log, options.log_delimiter, options.log_header_lines
        )
    else:
        log_source = JsonSource(options.log, options.log_json_paths)
    return log_source, _build_song_source(options)


def _build_song_source(options: Namespace) -> FileSource:
    if options.song_delimiter:
        return DelimitedSource(
            options.songs, options.song_delimiter, options.song_header_lines
        )
    return JsonSource(options.songs, one_per_file=not options.song_lines)


def _get_load_options(options: Namespace) -> dict[str, object]:
    return {"strict": options.strict, "database_name": options.database}


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, HOURLY if options.hourly else None)


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Build parent parsers for the option groups shared across subcommands."""
    groups = defaultdict(lambda: ArgumentParser(add_help=False))
    groups["output"].add_argument(
        "--output", required=True, help="the folder of the tables"
    )
    groups["database"].add_argument(
        "--database", help="the tables' database name in SQL"
    )
    groups["variant"].add_argument("--variant", choices=_VARIANTS, default="warehouse")
    groups["log"].add_argument(
        "--log", required=True, help="key prefix of the log files"
    )
    groups["mapping"].add_argument(
        "--log-json-paths", required=True, help="the log's mapping file"
    )
    log_format = groups["layout"].add_mutually_exclusive_group(required=True)
    log_format.add_argument("--log-json-paths", help="the mapping file of a JSON log")
    log_format.add_argument(
        "--log-json-keys", action="store_true", help="JSON by lower-case key"
    )
    log_format.add_argument(
        "--log-delimiter", help="the field separator of a delimited log"
    )
    groups["layout"].add_argument("--log-header-lines", type=int, default=1)
    groups["songs"].add_argument(
        "--songs", required=True, help="key prefix of the song files"
    )
    song_format = groups["songs"].add_mutually_exclusive_group()
    song_format.add_argument(
        "--song-lines", action="store_true", help="a JSON song on each line"
    )
    song_format.add_argument(
        "--song-delimiter", help="the field separator of delimited songs"
    )
    groups["songs"].add_argument("--song-header-lines", type=int, default=1)
    groups["strict"].add_argument(
        "--strict", action="store_true", help="fail at a bad record"
    )
    groups["stream"].add_argument(
        "--checkpoint", required=True, help="where progress is saved"
    )
    groups["stream"].add_argument(
        "--hourly", action="store_true", help="run on, once an hour"
    )
    groups["data"].add_argument(
        "--data-dir", required=True, help="the folder of Parquet data sets"
    )
    return dict(groups)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _build_parent_parsers()
    table_groups = ("output", "database", "variant")
    job_groups = ("log", "songs", "output", "database")

    def add_command(name: str, handler: Callable, *groups: str) -> ArgumentParser:
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    create_parser = add_command("create-tables", _create_tables, *table_groups)
    create_parser.add_argument(
        "--reset", action="store_true", help="drop them with their rows first"
    )

    add_command("sql", _sql, *table_groups).add_argument("select")

    load_parser = add_command("load", _load, *table_groups, "strict")
    load_parser.add_argument("table")
    load_parser.add_argument("select")
    load_parser.add_argument(
        "--replace", action="store_true", help="instead of appending"
    )

    add_command("warehouse", _warehouse, *job_groups, "layout", "strict")

    gated_parser = add_command("gated", _gated, *job_groups, "layout", "strict")
    gated_parser.add_argument(
        "--execution-date", required=True, type=datetime.fromisoformat
    )
    gated_parser.add_argument(
        "--run-id", help="a name of its own, to load the same date again"
    )
    gated_parser.add_argument(
        "--replace-dimensions",
        nargs="*",
        choices=DIMENSIONS,
        help="all, unless some are named",
    )
    gated_parser.add_argument(
        "--checks", type=Path, help="a TOML file of the gate's own checks"
    )
    gated_parser.add_argument(
        "--exact", action="store_true", help="reject records with unfit numbers"
    )
    gated_parser.add_argument("--retries", type=int, default=RetryPolicy.retries)
    gated_parser.add_argument(
        "--retry-minutes", type=float, default=RetryPolicy.delay.seconds / 60
    )

    backfill_parser = add_command(
        "backfill", _backfill, *job_groups, "layout", "strict"
    )
    backfill_parser.add_argument("--start", required=True, type=date.fromisoformat)
    backfill_parser.add_argument("--end", required=True, type=date.fromisoformat)
    backfill_parser.add_argument(
        "--run-id", help="keep the unchanged input that this run has staged"
    )

    add_command("incremental", _incremental, *job_groups, "mapping", "stream")
    stream_parser = add_command("stream", _stream, "log", "mapping", "output", "stream")
    stream_parser.add_argument("name", choices=STREAM_NAMES)

    lake_parser = add_command("lake", _lake)
    lake_parser.add_argument("environment")
    lake_parser.add_argument(
        "--config", required=True, type=Path, help="a TOML file of environments"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="the table's folder")
    compact_parser.add_argument("--rows-per-file", type=int, required=True)
    add_command("erase", _erase, "output").add_argument(
        "listeners", help="Parquet with their user_id"
    )

    add_command("check", _check, "data").add_argument("suite")
    add_command("check-tables", _check_tables, *table_groups).add_argument(
        "checks", type=Path
    )

    query_parser = add_command("query", _query, "data")
    query_names = sorted(discover_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--save-as", help="a new Parquet folder for the whole result"
    )
    return parser
