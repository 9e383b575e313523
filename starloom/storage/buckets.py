"""Scratch copies bucketed by join key, so that Spark can join them without a shuffle.

A shuffle serializes whole rows, repeating every string value. Parquet dictionary-encodes repeated
strings, so events use far less disk space as bucketed join input than as shuffle files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.session import clone_session
from starloom.storage.scratch import ScratchDirectory

# Each task keeps one file open per bucket to avoid sorting and spilling its rows.
MOST_BUCKETS = 64
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MOST_BUCKETS + 1)
}
_FILE_OPTIONS = {
    "compression": "zstd",
    # Limit the write buffers of each open file to a few megabytes.
    "parquet.block.size": 2 << 20,
    "parquet.page.size": 128 << 10,
    "parquet.dictionary.page.size": 128 << 10,
    "__globPaths__": False,
}


def bucketed(
    rows: DataFrame, keys: Sequence[str], buckets: int, scratch: ScratchDirectory
) -> DataFrame:
    """Write `rows` to `scratch`, bucketed by `keys`, and return a DataFrame over the result.

    Spark tracks bucketing only in table metadata, so a table is registered in the `default`
    database until the files are listed. Dropping this external table leaves the files in place.
    """
    spark = rows.sparkSession
    name = f"starloom_{uuid.uuid4().hex}"
    view = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
    table = f"default.{name}"
    rows.createGlobalTempView(name)
    try:
        writer = (
            clone_session(spark, _CONCURRENT_WRITER_SETTINGS)
            .table(view)
            .write.bucketBy(buckets, *keys)
        )
        writer.saveAsTable(table, "parquet", path=scratch.folder(name), **_FILE_OPTIONS)
        return spark.table(table)
    finally:
        spark.catalog.dropGlobalTempView(name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
