"""Backfill the fact table from a range of monthly input slices."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from starloom.plans import gated
from starloom.session import run_concurrently
from starloom.sources.staging import (
    DelimitedSource,
    JsonSource,
    Source,
    stage,
    stage_once,
    stage_slices,
)
from starloom.storage.database import Database
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN

logger = logging.getLogger(__name__)


def backfill_songplays(
    spark: SparkSession,
    log: JsonSource | DelimitedSource,
    songs: Source,
    output: str,
    start: date,
    end: date,
    *,
    run_id: str | None = None,
    strict: bool = False,
    database_name: str | None = None,
) -> Database:
    """Overwrite the facts for every month from `start` through `end`, inclusive.

    The log's prefix is a key template such as `log_data/{execution_date:%Y/%m}`. Only the months
    in the range are read, all in one job, and each is written as the fact load `YYYY/MM`. Facts
    are partitioned by input slice rather than event time, so a late-arriving event can never
    overwrite another month. Months without input are left unchanged.

    Calls with the same `run_id` are steps or retries of one run and reuse its staged months and
    catalog as long as the source files are unchanged. Facts are always rebuilt.

    Other jobs name their loads by run or batch, so `output` must not be shared with them.
    """
    slices = _find_slices_with_input(spark, log, start, end)
    database = Database(spark, output, gated.FACT_TABLES, database_name).create()
    if not slices:
        return database

    events = database["staging_events"]
    catalog = database["staging_songs"]
    stage_catalog = partial(stage_once, run=run_id) if run_id else stage
    run_concurrently(
        spark,
        lambda: stage_slices(events, slices, strict, run=run_id),
        lambda: stage_catalog(catalog, songs, strict),
    )
    with ScratchDirectory(spark) as scratch:
        staged_events = events.read_with_loads(slices)
        facts = gated.songplays(
            staged_events, catalog.read(), LOAD_COLUMN, scratch=scratch
        )
        database["songplays"].replace_loads(facts, slices, strict)
    return database


def list_month_starts(start: date, end: date) -> list[datetime]:
    """Return the first day of every month from the month of `start` through that of `end`."""
    first_month, last_month = (day.year * 12 + day.month - 1 for day in (start, end))
    if first_month > last_month:
        raise ValueError(f"The range starts at {start}, after its end at {end}")
    return [
        datetime(month // 12, month % 12 + 1, 1)
        for month in range(first_month, last_month + 1)
    ]


def _find_slices_with_input(
    spark: SparkSession, log: JsonSource | DelimitedSource, start: date, end: date
) -> dict[str, Source]:
    slices = {}
    for month in list_month_starts(start, end):
        source = slices[f"{month:%Y/%m}"] = log.for_run(execution_date=month)
        # Each month is fully overwritten, so a prefix matching only its first day would lose data.
        if source != log.for_run(execution_date=month.replace(day=28, hour=23)):
            raise ValueError(f"The key template {log.prefix} selects less than a month")
    if len(set(slices.values())) < len(slices):
        raise ValueError(
            f"The key template {log.prefix} gives several months the same files"
        )
    existing_slices = {
        name: source for name, source in slices.items() if source.exists(spark)
    }
    if len(existing_slices) < len(slices):
        logger.warning(
            "No input for %s", ", ".join(sorted(slices.keys() - existing_slices.keys()))
        )
    return existing_slices
