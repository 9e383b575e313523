"""Rewrite selected partitions of any Parquet table in place, with crash recovery.

New files are staged in a hidden sibling directory, followed by a plan file listing their
partitions. Once the plan exists, any process can complete the rewrite. Each partition is cleared,
marked as cleared, and then populated with its staged files. Readers may miss a partition's rows
while it is being swapped, and concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import run_concurrently
from starloom.storage import filesystem
from starloom.storage.writing import FINISHED_MARKER, write_nothing, write_parquet

# Metadata columns that identify a row's physical location.
FOLDER = "_folder"
FILE = "_file"
POSITION = "_position"

_MARKER_FILES = {FINISHED_MARKER, "_SUCCESS"}
_EMPTIED = "_EMPTIED"


class PartitionRewriter:
    """Rewrites a table's data directories, regardless of its partitioning scheme."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = filesystem.to_absolute_uri(spark, location)
        parent, _, name = self._location.rpartition("/")
        self._aside = f"{parent}/.{name}.rewrite"
        self._plan = f"{self._aside}/_plan"

    def open(self) -> DataFrame | None:
        """Complete any pending rewrite and read the table. Return None if it has no data files.

        The result has `FOLDER`, `FILE` and `POSITION` instead of the partition columns.
        """
        self.finish()
        reader = self._spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        pattern = filesystem.escape_glob(self._location)
        if not reader.load(pattern, "binaryFile").select("path").head(1):
            return None
        metadata_columns = {
            FOLDER: F.regexp_replace("_metadata.file_path", "/[^/]*$", ""),
            FILE: F.col("_metadata.file_path"),
            POSITION: F.col("_metadata.row_index"),
        }
        return reader.parquet(pattern).withColumns(metadata_columns)

    def rewrite(
        self, df: DataFrame, partition_uris: Collection[str], rows_per_file: int = 0
    ) -> None:
        """Overwrite the given partitions with `df`. Those that receive no rows are left empty."""
        if not partition_uris:
            return
        keyed_df = df.withColumn(FOLDER, F.md5(FOLDER)).drop(FILE, POSITION)
        write_parquet(keyed_df, self._aside, [FOLDER], "static", rows_per_file)
        file_names = {
            uri: filesystem.list_directory(self._spark, unquote(uri))
            for uri in partition_uris
        }
        plan = {
            uri: sorted(_MARKER_FILES.intersection(file_names[uri]))
            for uri in partition_uris
        }
        filesystem.write_text(self._spark, f"{self._plan}.begun", json.dumps(plan))
        filesystem.move(self._spark, f"{self._plan}.begun", self._plan)
        self.finish()

    def is_pending(self) -> bool:
        """Return whether a rewrite has written its plan but not yet completed."""
        return filesystem.exists(self._spark, self._plan)

    def finish(self) -> None:
        """Execute the pending plan, if any. Every step is idempotent."""
        spark = self._spark
        if not self.is_pending():
            return
        plan = json.loads(filesystem.read_text(spark, self._plan) or "{}")
        run_concurrently(
            spark, *(partial(self._swap, *partition) for partition in plan.items())
        )
        # Clear the plan before the `_EMPTIED` markers, or a retry would empty the partitions again.
        filesystem.write_text(spark, self._plan, "")
        write_nothing(spark, self._aside)

    def _swap(self, partition_uri: str, markers: list[str]) -> None:
        spark = self._spark
        target = unquote(partition_uri)
        source = (
            f"{self._aside}/{FOLDER}={hashlib.md5(partition_uri.encode()).hexdigest()}"
        )
        if not filesystem.exists(spark, f"{source}/{_EMPTIED}"):
            write_nothing(spark, target)
            filesystem.write_text(spark, f"{source}/{_EMPTIED}", "")
        for name in set(filesystem.list_directory(spark, source)) - {_EMPTIED}:
            if not filesystem.exists(spark, f"{target}/{name}"):
                filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")
        for marker in markers:
            filesystem.write_text(spark, f"{target}/{marker}", "")
