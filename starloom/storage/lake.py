"""Lake tables: plain Parquet directories named `<table>_table.parquet`, overwritten in full."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import TEXT, TableSpec, sql_string_literal, quoted
from starloom.session import scoped_settings
from starloom.storage import filesystem
from starloom.storage.folders import (
    ESCAPED_CHARS_PATTERN,
    HIVE_DEFAULT_PARTITION,
    exceeds_partition_count,
    read_small_partitions,
    write_small_partitions,
)
from starloom.storage.rewriting import PartitionRewriter
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.writing import (
    FINISHED_MARKER,
    MANY_PARTITIONS_SETTINGS,
    write_nothing,
    write_parquet,
)

_MAX_DIR_NAME_LENGTH = 255
# Up to this many partitions, Spark's built-in reader is about as fast as `read_small_partitions`.
_PARTITION_COUNT_THRESHOLD = 1000


@dataclass(frozen=True)
class LakeTable:
    """The schema and partition columns of a lake table."""

    spec: TableSpec
    partition_by: tuple[str, ...] = ()

    @property
    def text_partitions(self) -> list[str]:
        """The partition columns that hold free text."""
        text_columns = {field.name for field in self.spec.fields if field.type == TEXT}
        return [column for column in self.partition_by if column in text_columns]


class Lake:
    """A collection of lake tables under one root directory.

    Partition values that are too long or reserved for a directory name are replaced by their hash.
    The original value is stored in the data column `<column>_in_full` and restored by `read`.
    As in any Hive-style layout, an empty partition value reads back as null.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Iterable[LakeTable]
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables = {table.spec.name: table for table in tables}

    @property
    def names(self) -> list[str]:
        """The names of the tables."""
        return list(self._tables)

    def location(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}_table.parquet"

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite an entire table, including stale partitions. Columns are matched by position.

        The new data is staged first, so a failed write leaves the existing table unchanged.
        """
        target = self.location(name)
        PartitionRewriter(self.spark, target).finish()
        with ScratchDirectory(self.spark, f"{self.root}/_building") as scratch:
            staging_dir = scratch.folder(name)
            _write(self._tables[name], df, staging_dir)
            if filesystem.exists(self.spark, target):
                write_nothing(self.spark, target)
                for entry in filesystem.list_directory(self.spark, staging_dir):
                    filesystem.move(
                        self.spark, f"{staging_dir}/{entry}", f"{target}/{entry}"
                    )
            else:
                filesystem.move(self.spark, staging_dir, target)
            filesystem.write_text(self.spark, f"{target}/{FINISHED_MARKER}", "")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared types and column order.

        Raises:
            FileNotFoundError: If the table was never written, or a write to it was interrupted.
        """
        location = self.location(name)
        is_committed = filesystem.exists(self.spark, f"{location}/{FINISHED_MARKER}")
        if not is_committed or PartitionRewriter(self.spark, location).is_pending():
            raise FileNotFoundError(
                f"{location} is not complete; run its last job again"
            )
        table = self._tables[name]
        full_value_ddl = "".join(
            f", {quoted(_in_full(column))} string" for column in table.text_partitions
        )
        ddl = table.spec.ddl + full_value_ddl
        local_path = table.text_partitions and filesystem.get_local_path(
            self.spark, location
        )
        if local_path and exceeds_partition_count(
            local_path, table.partition_by, _PARTITION_COUNT_THRESHOLD
        ):
            df = read_small_partitions(self.spark, local_path, ddl, table.partition_by)
        else:
            df = self.spark.read.schema(ddl).parquet(filesystem.escape_glob(location))
        for column in table.text_partitions:
            df = df.withColumn(column, F.coalesce(_in_full(column), column))
        return df.select(*table.spec.columns)

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)


def _write(table: LakeTable, df: DataFrame, location: str) -> None:
    df = df.toDF(*table.spec.columns)
    if not table.text_partitions:
        write_parquet(df, location, table.partition_by)
        return
    for column in table.text_partitions:
        df = _sanitize_partition_column(df, column)
    # Text columns produce many small partitions, and every task would write to each of them.
    # Rebalancing assigns each partition to one task and splits oversized partitions.
    with scoped_settings(df.sparkSession, MANY_PARTITIONS_SETTINGS, unless_set=True):
        if local_path := filesystem.get_local_path(df.sparkSession, location):
            write_small_partitions(df, local_path, table.partition_by)
        else:
            write_parquet(
                df.hint("rebalance", *table.partition_by), location, table.partition_by
            )


def _in_full(column: str) -> str:
    return f"{column}_in_full"


def _sanitize_partition_column(df: DataFrame, column: str) -> DataFrame:
    value = quoted(column)
    escaped_bytes = f"octet_length({value}) + 2 * regexp_count({value}, {sql_string_literal(ESCAPED_CHARS_PATTERN)})"
    is_unsafe = (
        f"{escaped_bytes} >= {_MAX_DIR_NAME_LENGTH - len(column.encode())} "
        f"OR contains({value}, chr(0)) "
        f"OR {value} = '{HIVE_DEFAULT_PARTITION}' OR endswith({value}, '._COPYING_')"
    )
    return df.withColumns(
        {
            column: F.expr(f"IF({is_unsafe}, md5({value}), {value})"),
            _in_full(column): F.expr(f"IF({is_unsafe}, {value}, NULL)"),
        }
    )
