"""Scheduled ETL job: overwrite staging, append facts, run the quality gate, then load dimensions.

Each append is a load named after the run, so the tables themselves record the run's progress.
Restarting an interrupted run, from any process, skips the appends that already completed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.loads import load_dimension_checked
from starloom.jobs.retry import RetryPolicy
from starloom.operators.literals import create_literal_df
from starloom.plans import gated
from starloom.quality.checks import (
    Check,
    CheckFailed,
    CheckResult,
    enforce,
    has_rows,
    not_null_check,
)
from starloom.schema import TableSpec
from starloom.session import run_concurrently
from starloom.sources.staging import JsonSource, Source, stage, stage_once
from starloom.storage.database import Database
from starloom.storage.scratch import ScratchDirectory

logger = logging.getLogger(__name__)

DIMENSIONS = ("users", "songs", "artists", "time")


class GateFailed(CheckFailed):
    """The fact table failed a check. New fact rows are kept, and dimensions are unchanged."""


@dataclass(frozen=True)
class GatedRun:
    """One run of the job. A scheduler may call `execute`, or its four steps individually.

    Attributes:
        database: The target database, with its tables already created; see `gated_database`.
        log: The log source. Its prefix may contain `{execution_date}` and `{run_id}` placeholders.
        songs: The catalog source, which supports the same placeholders.
        execution_date: The logical date of the run.
        run_id: The load name, which defaults to the execution date. Use a different ID to
            deliberately append the same date again.
        append_dimensions: True to append to all dimensions, False to overwrite them, or the names
            of the dimensions to append to.
        strict: Whether an invalid row fails its load instead of being quarantined.
        retry: The retry policy for execution errors in loads and quality gate queries.
        checks: The quality gate's checks, in order. Their SQL may read any table in the database.
            By default the fact table must be non-empty, with no null start_time or userid.
    """

    database: Database
    log: Source
    songs: Source
    execution_date: datetime
    run_id: str | None = None
    append_dimensions: bool | Collection[str] = True
    strict: bool = False
    retry: RetryPolicy = RetryPolicy()
    checks: Sequence[Check] | None = None

    def __post_init__(self) -> None:
        if unknown := self._appended - set(DIMENSIONS):
            raise ValueError(f"{sorted(unknown)} are not among {', '.join(DIMENSIONS)}")

    @property
    def name(self) -> str:
        """The load name for this run."""
        return self.run_id or f"{self.execution_date:%Y%m%dT%H%M%S}"

    def gate(self) -> list[Check]:
        """Return the checks that the fact table must pass before dimensions are loaded."""
        if self.checks is not None:
            return list(self.checks)
        facts = self._stored("songplays")
        return [
            has_rows(facts),
            not_null_check(facts, "start_time"),
            not_null_check(facts, "userid"),
        ]

    def execute(self) -> list[CheckResult]:
        """Run all steps and return the gate's results. Raises `GateFailed` if the gate fails."""
        self.stage()
        self.load_fact()
        results = self.check_fact()
        self.load_dimensions()
        return results

    def stage(self) -> None:
        """Overwrite both staging tables with the run's input slice.

        A restarted run reuses its staged data if neither it nor the source files have changed. A
        catalog with one file per song is always restaged, to avoid an extra file listing per run.
        """
        loads = []
        stage_if_changed = partial(stage_once, run=self.name)
        has_file_per_song = (
            isinstance(self.songs, JsonSource) and self.songs.one_per_file
        )
        for name, source, stage_fn in (
            ("staging_events", self.log, stage_if_changed),
            (
                "staging_songs",
                self.songs,
                stage if has_file_per_song else stage_if_changed,
            ),
        ):
            run_source = source.for_run(
                execution_date=self.execution_date, run_id=self.name
            )
            load = partial(stage_fn, self.database[name], run_source, self.strict)
            loads.append(partial(self.retry.run, name, load))
        run_concurrently(self.database.spark, *loads)

    def load_fact(self) -> None:
        """Append the staged plays to the fact table, unless this run has already done so."""
        self.retry.run("songplays", self._append_facts)

    def check_fact(self) -> list[CheckResult]:
        """Run the quality gate against the entire fact table."""
        try:
            return self.retry.run(
                "gate", lambda: enforce(self.gate(), self.database.sql)
            )
        except CheckFailed as failure:
            raise GateFailed(failure.results) from None

    def load_dimensions(self) -> None:
        """Load the four dimensions concurrently and check that each is non-empty."""
        catalog = self._stored("staging_songs")
        dimensions = {
            "users": gated.users(self._stored("staging_events")),
            "songs": gated.songs(catalog),
            "artists": gated.artists(catalog),
            "time": gated.time(self._stored("songplays")),
        }
        loads = (
            partial(self._load_dimension, name, df) for name, df in dimensions.items()
        )
        run_concurrently(self.database.spark, *loads)

    def step_report(self, gate_results: Sequence[CheckResult]) -> DataFrame:
        """Build a per-step report from the gate's results: step_no, step, status and observed."""
        steps = [("load_fact", "ok", self._stored("songplays").count())]
        steps += [
            (result.name, "ok" if result.passed else "failed", result.observed)
            for result in gate_results
        ]
        steps += [
            (check.name, "skipped", None) for check in self.gate()[len(gate_results) :]
        ]
        gate_passed = all(result.passed for result in gate_results)
        steps += [("load_dimensions", "ok" if gate_passed else "skipped", None)]
        return create_literal_df(
            self.database.spark,
            ((step_no, *step) for step_no, step in enumerate(steps, start=1)),
            "step_no int, step string, status string, observed bigint",
        )

    def table_sizes(self, gate_results: Sequence[CheckResult]) -> tuple[int, int, int]:
        """Return row counts for staging_events, songplays and time. `gate_results` may be empty."""
        database = self.database
        count_fns = (database[name].count for name in ("staging_events", "time"))
        event_count, time_count = run_concurrently(database.spark, *count_fns)
        # Reuse the count from the default gate's first check; no later step changes the fact table.
        has_fact_count = self.checks is None and gate_results
        fact_count = (
            gate_results[0].observed
            if has_fact_count
            else database["songplays"].count()
        )
        return event_count, fact_count, time_count

    @property
    def _appended(self) -> set[str]:
        return set(
            DIMENSIONS
            if self.append_dimensions is True
            else self.append_dimensions or ()
        )

    def _stored(self, name: str) -> DataFrame:
        return self.database[name].read()

    def _append_facts(self) -> None:
        fact_table = self.database["songplays"]
        if not fact_table.has_load(self.name):
            events = self._stored("staging_events")
            catalog = self._stored("staging_songs")
            with ScratchDirectory(fact_table.spark) as scratch:
                facts = gated.songplays(events, catalog, scratch=scratch)
                fact_table.append(facts, self.name, self.strict)

    def _load_dimension(self, name: str, df: DataFrame) -> None:
        table = self.database[name]
        append = name in self._appended
        load = partial(
            load_dimension_checked, table, df, append, self.name, self.strict
        )
        self.retry.run(name, load)


def gated_database(
    spark: SparkSession,
    location: str,
    spec_overrides: Iterable[TableSpec] = (),
    name: str | None = None,
) -> Database:
    """Create the job's seven tables if absent. `spec_overrides` replaces table specs by name."""
    specs = {spec.name: spec for spec in (*gated.TABLES, *spec_overrides)}
    return Database(spark, location, specs.values(), name).create()


def run_gated_etl(
    spark: SparkSession,
    log: Source,
    songs: Source,
    output: str,
    execution_date: datetime,
    *,
    database_name: str | None = None,
    exact: bool = False,
    **options: object,
) -> Database:
    """Run the full job, writing to the tables under `output`. `options` are passed to `GatedRun`.

    With `exact`, a number that does not fit its type rejects the record instead of becoming null.
    """
    staging_specs = (
        (gated.EXACT_STAGING_EVENTS, gated.EXACT_STAGING_SONGS) if exact else ()
    )
    database = gated_database(spark, output, staging_specs, database_name)
    GatedRun(database, log, songs, execution_date, **options).execute()
    return database


def catch_up(
    database: Database,
    log: Source,
    songs: Source,
    dates: Iterable[datetime],
    **options: object,
) -> DataFrame:
    """Run or resume the job for each date in ascending order, and report on every run.

    A failed check stops only that date's run. The report has execution_date, failed_check (or
    null) and the table row counts after the run: staged_events, fact_rows and time_rows.
    """
    report = []
    for execution_date in sorted(dates):
        run = GatedRun(database, log, songs, execution_date, **options)
        gate_results, failed_check = [], None
        try:
            gate_results = run.execute()
        except CheckFailed as failure:
            logger.error("The run for %s has stopped: %s", execution_date, failure)
            failed_check = failure.results[-1].name
        report.append((execution_date, failed_check, *run.table_sizes(gate_results)))
    return create_literal_df(
        database.spark,
        report,
        "execution_date timestamp_ntz, failed_check string, "
        "staged_events bigint, fact_rows bigint, time_rows bigint",
    )


def load_fact_from_raw_files(
    spark: SparkSession,
    log: Source,
    songs: Source,
    output: str,
    execution_date: datetime,
    *,
    database_name: str | None = None,
    **options: object,
) -> Database:
    """Stage, load and validate only the fact table, quarantining records with any invalid value."""
    tables = (gated.EXACT_STAGING_EVENTS, gated.EXACT_STAGING_SONGS, gated.SONGPLAYS)
    database = Database(spark, output, tables, database_name).create()
    run = GatedRun(database, log, songs, execution_date, **options)
    run.stage()
    run.load_fact()
    run.check_fact()
    return database
