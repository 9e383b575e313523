"""Source definitions (input location and format) and functions to load them into staging tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import SOURCE_PATH
from starloom.schema import TableSpec, quoted
from starloom.sources.files import (
    fingerprint_files,
    has_files,
    read_lines,
    read_whole_files,
)
from starloom.sources.records import (
    parse_delimited_records,
    parse_json_records,
    key_path,
)
from starloom.storage import filesystem
from starloom.storage.table import LOAD_COLUMN, Table


class Source(Protocol):
    """An input source for a table."""

    def records(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Return the input with one column per table column, in order, before type casting."""

    def for_run(self, **context: object) -> Source:
        """Return the source scoped to the given run context."""


@dataclass(frozen=True)
class FileSource:
    """A source that reads the files under a key prefix.

    The prefix may be a `str.format` template over the run context, such as
    `log_data/{execution_date:%Y/%m}`, so that each run reads only its own slice.
    """

    prefix: str

    def for_run(self, **context: object) -> Self:
        """Return a copy with the prefix template rendered from the run context."""
        return replace(self, prefix=self.prefix.format(**context))

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any file or directory matches the prefix."""
        return has_files(spark, self.prefix)


@dataclass(frozen=True)
class JsonSource(FileSource):
    """A source of JSON objects, one per line or one per file.

    Attributes:
        json_paths: The location of a mapping file, `{"jsonpaths": ["$['a']['b'][0]", ...]}`, whose
            paths map to columns by position. If omitted, each column is read from the key that
            matches its lowercase name.
        one_per_file: Whether each file is a single object, which may span lines.
    """

    json_paths: str | None = None
    one_per_file: bool = False

    def paths(self, spark: SparkSession, spec: TableSpec) -> list[str]:
        """Return one JSON path per table column."""
        if self.json_paths is None:
            return [key_path(column.lower()) for column in spec.columns]
        paths = json.loads(filesystem.read_text(spark, self.json_paths))["jsonpaths"]
        if len(paths) != len(spec.fields):
            raise ValueError(
                f"{self.json_paths} has {len(paths)} paths, "
                f"but {spec.name} has {len(spec.fields)} columns"
            )
        return paths

    def records(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read one row per line or file, with a variant for each column."""
        paths = self.paths(spark, spec)
        read_fn = read_whole_files if self.one_per_file else read_lines
        return parse_json_records(read_fn(spark, self.prefix), paths)


@dataclass(frozen=True)
class DelimitedSource(FileSource):
    """A source of unquoted delimited text, with fields mapped to columns by position."""

    delimiter: str = ","
    header_lines: int = 1

    def records(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read one row per non-header line, with a string for each column."""
        lines_df = read_lines(spark, self.prefix, self.header_lines)
        return parse_delimited_records(lines_df, len(spec.fields), self.delimiter)


@dataclass(frozen=True)
class ParsedSource:
    """A source backed by an existing DataFrame, with columns mapped to the table by name.

    Attributes:
        path_column: The column holding each row's source path, recorded for quarantined rows.
    """

    rows: DataFrame
    path_column: str | None = None

    def for_run(self, **context: object) -> Self:
        """Return this source unchanged, since every run reads all rows."""
        return self

    def records(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Select the table's columns in schema order."""
        path_exprs = (
            [f"{quoted(self.path_column)} AS {SOURCE_PATH}"] if self.path_column else []
        )
        return self.rows.selectExpr(*map(quoted, spec.columns), *path_exprs)


def stage(table: Table, source: Source, strict: bool = False) -> None:
    """Overwrite a staging table with the source's records, making the load idempotent.

    Invalid records are quarantined. In strict mode, any invalid record fails the load instead, and
    the table keeps its existing rows.
    """
    table.replace(source.records(table.spark, table.spec), strict)


def stage_once(table: Table, source: Source, strict: bool = False, *, run: str) -> None:
    """Call `stage` unless the table still contains what this `run` staged from unchanged files.

    This lets a restarted run skip parsing its input again.
    """
    if not isinstance(source, FileSource):
        stage(table, source, strict)
        return
    checkpoint = _StagingCheckpoint(table, source, strict, run)
    if not checkpoint.holds():
        stage(table, source, strict)
        checkpoint.write()


def stage_slices(
    table: Table,
    sources: Mapping[str, JsonSource | DelimitedSource],
    strict: bool = False,
    *,
    run: str | None = None,
) -> None:
    """Overwrite each named load with its source's records in one job, leaving other loads intact.

    If `run` is given, skip loads that still contain what that run staged from unchanged files.
    """
    checkpoints = {
        name: _StagingCheckpoint(table, sources[name], strict, run, name)
        for name in sources
        if run
    }
    pending_loads = [
        name
        for name in sources
        if name not in checkpoints or not checkpoints[name].holds()
    ]
    if not pending_loads:
        return
    load_dfs = (
        sources[name]
        .records(table.spark, table.spec)
        .withColumn(LOAD_COLUMN, F.lit(name))
        for name in pending_loads
    )
    table.replace_loads(reduce(DataFrame.union, load_dfs), pending_loads, strict)
    for name in checkpoints.keys() & pending_loads:
        checkpoints[name].write()


class _StagingCheckpoint:
    """A fingerprint of the input files from which a run staged a table or one of its loads.

    The input is listed before staging, so a file modified during staging is re-read next time.
    """

    def __init__(
        self,
        table: Table,
        source: FileSource,
        strict: bool,
        run: str,
        load: str | None = None,
    ) -> None:
        json_paths = (
            source.paths(table.spark, table.spec)
            if isinstance(source, JsonSource)
            else None
        )
        fingerprint = fingerprint_files(table.spark, source.prefix)
        self._request = (run, source, json_paths, table.spec, strict, fingerprint)
        self._table = table
        self._loads = None if load is None else [load]
        suffix = "" if load is None else f"-{quote(load, safe='')}"
        self._file = f"{table.location}/_staged{suffix}"

    def holds(self) -> bool:
        spark, path = self._table.spark, self._file
        return (
            filesystem.exists(spark, path)
            and filesystem.read_text(spark, path) == self._state()
        )

    def write(self) -> None:
        filesystem.write_text(self._table.spark, self._file, self._state())

    def _state(self) -> str:
        staged_files = sorted(self._table.read_with_loads(self._loads).inputFiles())
        return hashlib.sha256(repr((self._request, staged_files)).encode()).hexdigest()
