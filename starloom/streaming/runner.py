"""Helpers to start streaming queries and to name and read each micro-batch's output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.conform import REJECTION
from starloom.schema import sql_string_literal
from starloom.session import scoped_settings, get_shuffle_partitions
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN, Table
from starloom.storage.writing import WRITE_SETTINGS

HOURLY = "1 hour"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. A restarted query resumes from it.
        every: Trigger interval such as `HOURLY`, or None to process available data and then stop.
        state_partitions: Number of state store partitions for aggregations. Defaults to the
            session's shuffle partitions. Each partition writes files in every batch, and the
            number is fixed when the query first starts.
        quarantine: Table to which `start_events` writes the `REJECTION` of each rejected row.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None
    quarantine: Table | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `stream_df` and its ID to `handler`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .trigger(**trigger)
        )
        # Micro-batches are planned with the settings captured at query start, not at write time.
        with scoped_settings(stream_df.sparkSession, WRITE_SETTINGS, unless_set=True):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_events(
        self, events_df: DataFrame, columns: Sequence[str], handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes the selected `columns` of each batch's events to `handler`.

        Each batch is first materialized to Parquet, so `handler` can run multiple actions without
        reparsing the source files.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchDirectory(batch_df.sparkSession) as scratch:
                parsed_df = scratch.materialize(batch_df)
                if self.quarantine:
                    rejected_df = parsed_df.filter(f"{REJECTION} IS NOT NULL").select(
                        f"{REJECTION}.*"
                    )
                    # The suffix avoids overwriting loads from another query with its own batch IDs.
                    self.quarantine.append(
                        rejected_df, f"{get_batch_load_name(batch_id)}-events"
                    )
                    parsed_df = parsed_df.filter(f"{REJECTION} IS NULL").drop(REJECTION)
                handler(parsed_df, batch_id)

        required_columns = [*columns, REJECTION] if self.quarantine else columns
        return self.start(events_df.select(*required_columns), process_batch)

    def start_totals(
        self, totals_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an aggregation in update mode, passing each batch's changed rows to `handler`."""
        spark = totals_df.sparkSession
        num_partitions = self.state_partitions or get_shuffle_partitions(spark)
        with scoped_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return self.start(totals_df, handler, "update")


def get_batch_load_name(batch_id: int) -> str:
    """Return a batch's load name, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:012d}"


def read_batch(table: Table, batch_id: int) -> DataFrame:
    """Read the rows written by the given batch."""
    return table.read_with_loads([get_batch_load_name(batch_id)]).drop(LOAD_COLUMN)


def read_previous_batches(table: Table, batch_id: int) -> DataFrame:
    """Read the rows written by earlier batches. The result is the same when a batch is replayed."""
    return (
        table.read_with_loads()
        .filter(f"{LOAD_COLUMN} < {sql_string_literal(get_batch_load_name(batch_id))}")
        .drop(LOAD_COLUMN)
    )
