"""Start an event log stream by name, reading raw JSON files into a table in an output directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.schema import Field, TableSpec
from starloom.sources.staging import JsonSource
from starloom.storage.table import Table
from starloom.streaming import events, listeners, totals, trending
from starloom.streaming.arrivals import (
    read_event_stream,
    read_event_and_reject_stream,
    read_line_stream,
    read_reject_stream,
)
from starloom.streaming.runner import StreamRun, get_batch_load_name

REJECTED_LINES = TableSpec(
    "rejected_lines", tuple(map(Field, ("path", "text", "reason", "field")))
)

# Maps each stream name to its start function and table specs. The first table names the stream.
_STREAMS = {
    specs[0].name: (start_fn, specs)
    for start_fn, *specs in (
        (totals.start_hourly_plays, totals.HOURLY_PLAYS),
        (
            trending.start_trending_artists,
            trending.TRENDING_ARTISTS,
            trending.SLOT_PLAYS,
        ),
        (totals.start_file_checks, totals.FILE_CHECKS),
        (events.start_unique_events, events.UNIQUE_EVENTS),
        (
            events.start_errors_after_plays,
            events.ERRORS_AFTER_PLAYS,
            events.PLAYS_AND_ERRORS,
        ),
        (listeners.start_current_users, listeners.CURRENT_USERS),
        (listeners.start_listening_sessions, listeners.SESSION_CHANGES),
    )
}
STREAM_NAMES = tuple(_STREAMS)


@dataclass(frozen=True)
class LogStream:
    """A stream's running queries. The hourly aggregation has a second one for rejected lines."""

    queries: tuple[StreamingQuery, ...]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Each resumes from its checkpoint on restart."""
        for query in self.queries:
            query.stop()


def stream_table(spark: SparkSession, name: str, output: str) -> Table:
    """Return the stream's target table under `output`."""
    return Table(spark, f"{output}/{name}", _STREAMS[name][1][0])


def rejected_lines(spark: SparkSession, name: str, output: str) -> Table:
    """Return the stream's quarantine table of rejected lines and their rejection reasons."""
    return Table(spark, f"{output}/{name}_{REJECTED_LINES.name}", REJECTED_LINES)


def start_log_stream(
    spark: SparkSession,
    name: str,
    source: JsonSource,
    output: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> LogStream:
    """Start the named stream, updating its table and quarantine from files in `source.prefix`."""
    start_fn, specs = _STREAMS[name]
    tables = [Table(spark, f"{output}/{spec.name}", spec) for spec in specs]
    if name == totals.FILE_CHECKS.name:
        return LogStream(
            (
                start_fn(
                    read_line_stream(spark, source.prefix, files_per_batch),
                    *tables,
                    run,
                ),
            )
        )
    if name != totals.HOURLY_PLAYS.name:
        parsed_df = read_event_and_reject_stream(spark, source, files_per_batch)
        run_with_quarantine = replace(
            run, quarantine=rejected_lines(spark, name, output)
        )
        return LogStream((start_fn(parsed_df, *tables, run_with_quarantine),))

    # An aggregation's micro-batches contain only totals, so rejected lines need a separate query.
    def quarantine_batch(rejected_df: DataFrame, batch_id: int) -> None:
        rejected_lines(spark, name, output).append(
            rejected_df, get_batch_load_name(batch_id)
        )

    main_query = start_fn(
        read_event_stream(spark, source, files_per_batch), *tables, run
    )
    rejects_run = StreamRun(f"{run.checkpoint}/{REJECTED_LINES.name}", run.every)
    return LogStream(
        (
            main_query,
            rejects_run.start(
                read_reject_stream(spark, source, files_per_batch), quarantine_batch
            ),
        )
    )
