"""Parquet tables partitioned by load, each with a quarantine for invalid rows.

A table is a standard partitioned directory:

    <location>/rows=accepted/load=<name>/part-*.parquet
    <location>/rows=rejected/load=<name>/part-*.parquet

Each load is a single dynamic partition overwrite. Spark stages the new partitions and commits
them only after the whole job has succeeded, so:

* a failed load leaves the table unchanged, and a load may read the table that it replaces;
* writing a load under the same name replaces it, making retries and replays idempotent;
* valid and invalid rows are separated in a single pass over the input.

On an object store, that commit is a non-atomic copy. A partition is therefore visible only once it
has a `_FINISHED` marker, and a committed load is never overwritten in place: its versions alternate
between `load=<name>` and `load=<name>~`. During a swap, the `_swap` file lists the old and new
partitions. The old ones stay active until all new ones are committed, and are then cleared.
If the writer crashes at any point, readers see either all old rows or all new rows.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import LoadRejected
from starloom.operators.conform import REJECTION, REJECTION_TYPE, conform
from starloom.operators.literals import create_literal_df
from starloom.operators.numbering import number_rows
from starloom.schema import TableSpec, quoted
from starloom.session import run_concurrently, scoped_settings, clone_session
from starloom.storage import filesystem
from starloom.storage.scratch import ScratchDirectory, new_scratch_location
from starloom.storage.writing import (
    FINISHED_MARKER,
    MANY_PARTITIONS_SETTINGS,
    TABLE_SETTINGS,
    write_nothing,
    write_parquet,
)

logger = logging.getLogger(__name__)

LOAD_COLUMN = "load"

_OUTCOME_COLUMN = "rows"
_ACCEPTED = "accepted"
_REJECTED = "rejected"
_OUTCOMES = (_ACCEPTED, _REJECTED)
_FULL_LOAD_NAME = "all"
_ALTERNATE_SUFFIX = "~"
_STRICT_LOAD_ERROR_PREFIX = "Strict load refused a record: "
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, optionally registered in the SQL catalog as `sql_name`.

    Every write matches input columns to the schema by position, casts them and quarantines
    invalid rows. With `strict=True`, any invalid row raises `LoadRejected` instead.
    """

    spark: SparkSession
    location: str
    spec: TableSpec
    sql_name: str | None = None

    def __post_init__(self) -> None:
        if {_OUTCOME_COLUMN, LOAD_COLUMN} & {
            column.lower() for column in self.spec.columns
        }:
            raise ValueError(
                f"{self.spec.name}: the names {_OUTCOME_COLUMN} and {LOAD_COLUMN} are reserved"
            )

    @property
    def data_location(self) -> str:
        """The directory containing the accepted rows."""
        return self._folder(_ACCEPTED)

    def read(self) -> DataFrame:
        """Read the accepted rows. The result is empty if nothing has been written."""
        return self.read_with_loads().drop(LOAD_COLUMN)

    def read_with_loads(self, loads: Collection[str] | None = None) -> DataFrame:
        """Read accepted rows with their load name. Given `loads`, list and read only those."""
        return self._scan(_ACCEPTED, loads)

    def count(self) -> int:
        """Count the accepted rows using Parquet footer metadata."""
        df = Table(
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.location,
            self.spec,
        ).read()
        # Empty files report no count, so the total is null if every file is empty.
        return df.selectExpr("count(*)").first()[0] or 0

    def rejects(self) -> DataFrame:
        """Return the path, text, reason, field and load of each quarantined row."""
        return self._scan(_REJECTED).select(f"{REJECTION}.*", LOAD_COLUMN)

    def loads(self) -> list[str]:
        """Return the names of committed loads, including empty ones."""
        return sorted(
            name.removesuffix(_ALTERNATE_SUFFIX)
            for name in self._marked() - self._void()
        )

    def begun_loads(self) -> set[str]:
        """Return the names of all loads, committed or not, using a single directory listing."""
        return {
            name.removesuffix(_ALTERNATE_SUFFIX)
            for name in self._folder_names(_ACCEPTED)
        }

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        return bool(self._marked([load]) - self._void())

    def append(
        self, rows: DataFrame, load: str | None = None, strict: bool = False
    ) -> None:
        """Append rows atomically, replacing any existing load with the same name."""
        self._write_load(conform(rows, self.spec), load or generate_load_name(), strict)

    def insert(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        identity: str | None = None,
        load: str | None = None,
        strict: bool = False,
    ) -> None:
        """Append rows into the given columns. All other columns except `identity` are null.

        The identity column gives accepted rows consecutive IDs, starting at 0 in an empty table
        and otherwise after the maximum ID in other loads, so that a retry reuses the same IDs.
        """
        invalid_columns = set(columns) - (set(self.spec.columns) - {identity})
        if invalid_columns:
            raise ValueError(
                f"Cannot insert into {sorted(invalid_columns)} of {self.spec.name}"
            )
        placeholders = {
            name: "0L" if name == identity else "NULL" for name in self.spec.columns
        }
        expressions = placeholders | {name: quoted(name) for name in columns}
        conformed_df = conform(
            rows.toDF(*columns).selectExpr(*expressions.values()), self.spec
        )
        load = load or generate_load_name()
        with ScratchDirectory(self.spark) as scratch:
            if identity is not None:
                other_loads_df = self.read_with_loads().filter(
                    F.col(LOAD_COLUMN) != load
                )
                max_id = other_loads_df.agg(F.max(identity)).first()[0]
                start = 0 if max_id is None else max_id + 1
                conformed_df = number_rows(
                    conformed_df, identity, scratch, start, f"{REJECTION} IS NULL"
                )
            self._write_load(conformed_df, load, strict)

    def replace(self, rows: DataFrame, strict: bool = False) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        Earlier loads are emptied but remain committed, so a resumed run does not reprocess them.
        """
        loads_with_files = {
            name.removesuffix(_ALTERNATE_SUFFIX)
            for name, _ in self._some_files(self._marked())
        }
        full_load_df = conform(rows, self.spec).withColumn(
            LOAD_COLUMN, F.lit(_FULL_LOAD_NAME)
        )
        self._write(full_load_df, {_FULL_LOAD_NAME, *loads_with_files}, strict)

    def replace_loads(
        self, rows: DataFrame, loads: Collection[str], strict: bool = False
    ) -> None:
        """Overwrite several loads in one job, leaving all others untouched.

        `LOAD_COLUMN` identifies each row's load. Any of `loads` that receives no rows is emptied.
        """
        self._write(conform(rows, self.spec, keep=[LOAD_COLUMN]), loads, strict)

    def replace_scattered_loads(self, rows: DataFrame, loads: Collection[str]) -> None:
        """Run `replace_loads` on input where each task spans many loads, such as days or buckets.

        Rebalancing assigns each load to one task and splits oversized loads.
        """
        with scoped_settings(
            rows.sparkSession, MANY_PARTITIONS_SETTINGS, unless_set=True
        ):
            self.replace_loads(rows.hint("rebalance", LOAD_COLUMN), loads)

    def truncate(self) -> None:
        """Remove all rows and loads from the table and its quarantine."""
        self._end_swap()
        for outcome in _OUTCOMES:
            if filesystem.list_directory(self.spark, self._folder(outcome)):
                write_nothing(self.spark, self._folder(outcome))
        self._refresh_catalog()

    def _write_load(self, conformed_df: DataFrame, load: str, strict: bool) -> None:
        self._write(conformed_df.withColumn(LOAD_COLUMN, F.lit(load)), [load], strict)

    def _write(
        self, conformed_df: DataFrame, loads: Collection[str], strict: bool
    ) -> None:
        if any(load.endswith(_ALTERNATE_SUFFIX) for load in loads):
            raise ValueError(f"The name of a load cannot end in {_ALTERNATE_SUFFIX}")
        self._end_swap()
        old_names = self._marked(loads)
        new_names = [
            load + _ALTERNATE_SUFFIX if load in old_names else load
            for load in sorted(loads)
        ]
        if old_names:
            swap = {"old": sorted(old_names), "new": new_names}
            filesystem.write_text(self.spark, self._swap_file, json.dumps(swap))
        if loads_to_suffix := sorted(old_names & set(loads)):
            suffix = F.when(
                F.col(LOAD_COLUMN).isin(loads_to_suffix), _ALTERNATE_SUFFIX
            ).otherwise("")
            conformed_df = conformed_df.withColumn(
                LOAD_COLUMN, F.concat(LOAD_COLUMN, suffix)
            )

        stale_files = [file for _, file in self._some_files(new_names)]
        logger.info("Loading %s into %s", self.spec.name, self.location)
        self._save_by_outcome(conformed_df, strict)
        # A dynamic overwrite neither clears nor creates a partition for which it has no rows.
        for file in stale_files:
            if filesystem.exists(self.spark, file):
                write_nothing(self.spark, file.rpartition("/")[0])
        if new_names and not any(self._some_files(new_names, [_ACCEPTED])):
            # Write an empty Parquet file so that other tools can still infer the schema.
            empty_df = create_literal_df(self.spark, [], self.spec.ddl)
            write_parquet(
                empty_df, self._load_folder(_ACCEPTED, new_names[0]), overwrite="static"
            )
        run_concurrently(
            self.spark, *(partial(self._mark_finished, name) for name in new_names)
        )
        if old_names:
            self._end_swap()
        self._refresh_catalog()

    def _mark_finished(self, name: str) -> None:
        filesystem.write_text(self.spark, self._marker(name), "")

    def _marked(self, loads: Collection[str] | None = None) -> set[str]:
        """Return the names of partitions with a commit marker, optionally limited to `loads`."""
        if loads is None:
            pattern = f"{filesystem.escape_glob(self.data_location)}/{LOAD_COLUMN}=*/{FINISHED_MARKER}"
            markers = filesystem.matches(self.spark, pattern)
            return {_parse_load_name(marker.split("/")[-2]) for marker in markers}
        candidates = {
            load + suffix for load in loads for suffix in ("", _ALTERNATE_SUFFIX)
        }
        existing = candidates & self._folder_names(_ACCEPTED)
        return {
            name
            for name in existing
            if filesystem.exists(self.spark, self._marker(name))
        }

    def _void(self) -> set[str]:
        """Return a pending swap's inactive partitions: old if it has committed, otherwise new."""
        has_swap_file = filesystem.exists(self.spark, self._swap_file)
        if not (
            swap_json := has_swap_file
            and filesystem.read_text(self.spark, self._swap_file)
        ):
            return set()
        swap = json.loads(swap_json)
        is_committed = all(
            filesystem.exists(self.spark, self._marker(name)) for name in swap["new"]
        )
        return set(swap["old" if is_committed else "new"])

    def _end_swap(self) -> None:
        inactive = self._void()
        existing = {
            outcome: self._folder_names(outcome) for outcome in _OUTCOMES if inactive
        }
        cleanup_tasks = [
            partial(write_nothing, self.spark, self._load_folder(outcome, name))
            for outcome, name in product(existing, inactive)
            if name in existing[outcome]
        ]
        run_concurrently(self.spark, *cleanup_tasks)
        if inactive:
            filesystem.write_text(self.spark, self._swap_file, "")

    def _some_files(
        self, names: Collection[str], outcomes: Sequence[str] = _OUTCOMES
    ) -> Iterator[tuple[str, str]]:
        """Yield the name and one data file path for each given partition that has data files."""
        for outcome in outcomes:
            for name in self._folder_names(outcome).intersection(names):
                directory = filesystem.escape_glob(self._load_folder(outcome, name))
                for file in filesystem.matches(self.spark, f"{directory}/*.parquet")[
                    :1
                ]:
                    yield name, file

    def _save_by_outcome(self, conformed_df: DataFrame, strict: bool) -> None:
        raise_expr = (
            f"raise_error(concat('{_STRICT_LOAD_ERROR_PREFIX}', to_json({REJECTION})))"
        )
        on_invalid = raise_expr if strict else f"'{_REJECTED}'"
        outcome = F.expr(f"IF({REJECTION} IS NULL, '{_ACCEPTED}', {on_invalid})")
        output_df = conformed_df.withColumn(_OUTCOME_COLUMN, outcome)
        try:
            with scoped_settings(
                output_df.sparkSession, TABLE_SETTINGS, unless_set=True
            ):
                write_parquet(
                    output_df, self.location, [_OUTCOME_COLUMN, LOAD_COLUMN], "dynamic"
                )
        except PySparkException as error:
            message = (error.getMessageParameters() or {}).get("errorMessage", "")
            if message.startswith(_STRICT_LOAD_ERROR_PREFIX):
                raise LoadRejected(f"{self.spec.name}: {message}") from None
            raise

    def _refresh_catalog(self) -> None:
        if self.sql_name is not None and self.spark.catalog.tableExists(self.sql_name):
            self.spark.catalog.refreshTable(self.sql_name)

    def _scan(self, outcome: str, loads: Collection[str] | None = None) -> DataFrame:
        ddl = self.spec.ddl if outcome == _ACCEPTED else f"{REJECTION} {REJECTION_TYPE}"
        schema = f"{ddl}, {LOAD_COLUMN} string"
        root = self._folder(outcome)
        existing = self._folder_names(outcome)
        active = existing & self._marked(loads) - self._void()
        if not active:
            return create_literal_df(self.spark, [], schema)
        paths = (
            [root]
            if active == existing
            else [self._load_folder(outcome, x) for x in active]
        )
        reader = self.spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*map(filesystem.escape_glob, paths))
        return df.withColumn(
            LOAD_COLUMN, F.rtrim(LOAD_COLUMN, F.lit(_ALTERNATE_SUFFIX))
        )

    def _folder_names(self, outcome: str) -> set[str]:
        names = filesystem.list_directory(self.spark, self._folder(outcome))
        return {
            _parse_load_name(name)
            for name in names
            if name.startswith(f"{LOAD_COLUMN}=")
        }

    @property
    def _swap_file(self) -> str:
        return f"{self.location}/_swap"

    def _marker(self, name: str) -> str:
        return f"{self._load_folder(_ACCEPTED, name)}/{FINISHED_MARKER}"

    def _folder(self, outcome: str) -> str:
        return f"{self.location}/{_OUTCOME_COLUMN}={outcome}"

    def _load_folder(self, outcome: str, load: str) -> str:
        return f"{self._folder(outcome)}/{filesystem.get_partition_dir_name(self.spark, LOAD_COLUMN, load)}"


def generate_load_name() -> str:
    """Generate a unique load name."""
    return str(uuid.uuid4())


def create_scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Create an empty table in scratch storage, kept until the application ends."""
    return Table(spark, new_scratch_location(spark), spec)


def _parse_load_name(dir_name: str) -> str:
    return unquote(dir_name.removeprefix(f"{LOAD_COLUMN}="))
