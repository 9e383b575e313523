"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.storage import filesystem
from starloom.storage.writing import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A unique temporary directory under `parent`, by default the shared checkpoint directory.

    When used as a context manager, the directory is deleted on exit. Otherwise it is kept until
    the application ends, so that a DataFrame returned to the caller can still read from it.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._location = (
            f"{parent or get_checkpoint_dir(spark)}/starloom-{uuid.uuid4().hex}"
        )
        self._files, self._path = filesystem.get_fs_and_path(spark, self._location)
        self._written: dict[DataFrame, str] = {}
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def folder(self, name: str) -> str:
        """Return the path of the named subdirectory."""
        return f"{self._location}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame that reads it back.

        This truncates the lineage and freezes non-deterministic values. It also gives Spark
        accurate size statistics for deciding whether to broadcast the result.
        """
        location = self.folder(uuid.uuid4().hex)
        write_parquet(df, location)
        stored_df = self._spark.read.schema(df.schema).parquet(
            filesystem.escape_glob(location)
        )
        self._written[stored_df] = location
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete `materialize` results that are no longer needed, such as earlier iterations."""
        for df in dfs:
            self._files.delete(
                filesystem.get_fs_and_path(self._spark, self._written.pop(df))[1], True
            )

    def close(self) -> None:
        """Delete the directory. DataFrames that read from it can no longer be used."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()


def new_scratch_location(spark: SparkSession) -> str:
    """Return an unused scratch path that is kept until the application ends."""
    return ScratchDirectory(spark).folder("output")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in a `ScratchDirectory` that is kept until the application ends."""
    return ScratchDirectory(df.sparkSession).materialize(df)
