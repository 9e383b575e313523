"""Data lake jobs that read JSON files and fully overwrite five Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.plans import lake as plans
from starloom.plans.events import plays
from starloom.reports import star
from starloom.session import run_concurrently
from starloom.sources.datasets import SONG_DDL
from starloom.sources.inference import read_json_fields
from starloom.storage.lake import Lake
from starloom.storage.scratch import ScratchDirectory

PREVIEW_ROW_LIMIT = 10

# The log fields used by the lake tables.
_LOG_DDL = (
    "page string, artist string, song string, ts bigint, userId string, firstName string, "
    "lastName string, gender string, level string, sessionId bigint, location string, "
    "userAgent string"
)


@dataclass(frozen=True)
class LakeEnvironment:
    """Input and output configuration for one deployment.

    Attributes:
        songs: A glob pattern for the catalog's JSON files.
        logs: A glob pattern for the log's JSON files.
        output: The root directory of the lake.
        multi_line_songs: Whether each song file is one JSON object that may span multiple lines.
        song_partitions: Partition columns for the songs table. The default, year and artist, writes
            one small file per pair; with millions of artists, partition by year only.
    """

    songs: str
    logs: str
    output: str
    multi_line_songs: bool = False
    song_partitions: Sequence[str] = plans.SONGS.partition_by


@dataclass(frozen=True)
class LakeRun:
    """The result of a full run: the written lake and the collected rows of each sample report."""

    lake: Lake
    reports: dict[str, list[Row]]


def open_lake(
    spark: SparkSession,
    root: str,
    song_partitions: Sequence[str] = plans.SONGS.partition_by,
) -> Lake:
    """Return a `Lake` with the five star schema tables under `root`."""
    songs_spec = replace(plans.SONGS, partition_by=tuple(song_partitions))
    return Lake(
        spark,
        root,
        [songs_spec if table is plans.SONGS else table for table in plans.TABLES],
    )


def run_song_job(lake: Lake, songs_glob: str, multi_line_songs: bool = False) -> None:
    """Overwrite the songs and artists tables from the catalog files matching `songs_glob`."""
    with ScratchDirectory(lake.spark) as scratch:
        write_catalog_tables(
            lake, _materialize_catalog(lake, songs_glob, multi_line_songs, scratch)
        )


def run_log_job(
    lake: Lake, logs_glob: str, songs_glob: str, multi_line_songs: bool = False
) -> None:
    """Overwrite the users, time and songplays tables from the matching log and catalog files."""
    with ScratchDirectory(lake.spark) as scratch:
        catalog = _materialize_catalog(lake, songs_glob, multi_line_songs, scratch)
        write_log_tables(lake, _materialize_plays(lake, logs_glob, scratch), catalog)


def run_lake_etl(
    spark: SparkSession, environments: Mapping[str, LakeEnvironment], name: str
) -> LakeRun:
    """Run both jobs in the named environment, register SQL views and run the sample reports.

    Raises:
        ValueError: If no environment matches `name` (case-insensitive).
    """
    environment = {env_name.lower(): env for env_name, env in environments.items()}.get(
        name.lower()
    )
    if environment is None:
        raise ValueError(
            f"Unknown environment {name!r}; there are {', '.join(environments)}"
        )
    lake = open_lake(spark, environment.output, environment.song_partitions)
    with ScratchDirectory(spark) as scratch:
        catalog = _materialize_catalog(
            lake, environment.songs, environment.multi_line_songs, scratch
        )
        write_catalog_tables(lake, catalog)
        write_log_tables(
            lake, _materialize_plays(lake, environment.logs, scratch), catalog
        )
    lake.create_views()
    return LakeRun(lake, run_sample_reports(spark))


def write_catalog_tables(lake: Lake, catalog: DataFrame) -> None:
    """Overwrite the songs and artists tables from a parsed catalog."""
    run_concurrently(
        lake.spark,
        lambda: lake.replace("songs", plans.songs(catalog)),
        lambda: lake.replace("artists", plans.artists(catalog)),
    )


def write_log_tables(lake: Lake, log: DataFrame, catalog: DataFrame) -> None:
    """Overwrite the users, time and songplays tables from a parsed log and catalog."""
    with ScratchDirectory(lake.spark) as scratch:
        run_concurrently(
            lake.spark,
            lambda: lake.replace("users", plans.users(log)),
            lambda: lake.replace("time", plans.time(log)),
            lambda: lake.replace("songplays", plans.songplays(log, catalog, scratch)),
        )


def run_sample_reports(spark: SparkSession) -> dict[str, list[Row]]:
    """Collect a preview of plays by hour and gender, and plays by device, from the lake's views."""
    songplays, users, time = (
        spark.table(view) for view in ("songplays", "users", "time")
    )
    reports = {
        "plays_by_hour_gender": star.plays_by_hour_gender(
            songplays, users, time, PREVIEW_ROW_LIMIT
        ),
        "plays_by_device": star.plays_by_device(songplays),
    }
    return dict(
        zip(
            reports,
            run_concurrently(spark, *(report.collect for report in reports.values())),
        )
    )


def _materialize_catalog(
    lake: Lake, pattern: str, multi_line: bool, scratch: ScratchDirectory
) -> DataFrame:
    """Parse the many small catalog files into Parquet once, since several tables read them."""
    return scratch.materialize(
        read_json_fields(lake.spark, pattern, SONG_DDL, multi_line)
    )


def _materialize_plays(
    lake: Lake, pattern: str, scratch: ScratchDirectory
) -> DataFrame:
    log = read_json_fields(lake.spark, pattern, _LOG_DDL)
    return scratch.materialize(plays(log.toDF(*map(str.lower, log.columns))))
