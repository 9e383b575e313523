"""Read text from every file whose path starts with a key prefix, at any depth.

Spark scans skip empty files and names that start with `_` or `.`. This module treats them as
regular input and skips only writer artifacts, such as `_SUCCESS` markers and checksums.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import SOURCE_PATH, SOURCE_TEXT
from starloom.operators.literals import create_literal_df
from starloom.session import scoped_settings
from starloom.storage import filesystem

# Without this, Spark looks for streaming sink metadata at the literal glob and logs a stack trace.
WILDCARD_SETTINGS = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}

# Marker files, checksums and temporary output from Spark, Hadoop and file managers.
_NON_DATA_PATH = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.spark-staging-.*|\..*\.crc"
    r"|.*\._COPYING_|\.DS_Store"
)
_HIDDEN_FILE = re.compile(r"\..*|_[^=]*", re.DOTALL)
_HIDDEN_FOLDER = re.compile(r"\..*|_(?!(common_)?metadata)[^=]*", re.DOTALL)


def read_lines(spark: SparkSession, prefix: str, header_lines: int = 0) -> DataFrame:
    """Read one row per line as `SOURCE_PATH` and `SOURCE_TEXT`, skipping each file's header lines.

    Supports LF and CRLF line endings. Large files are split across tasks.
    """
    if header_lines < 0:
        raise ValueError("header_lines cannot be negative")
    hidden_paths, _ = _list_hidden_and_empty_files(spark, prefix)
    lines_df = _scan(spark, prefix, hidden_paths, "text", lineSep="\n")
    if header_lines:
        lines_df = lines_df.filter(~_is_header(header_lines))
    text_sql = "IF(endswith(value, chr(13)), left(value, length(value) - 1), value)"
    return lines_df.selectExpr(SOURCE_PATH, f"{text_sql} AS {SOURCE_TEXT}")


def read_whole_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Read each uncompressed file, even if empty, as a row of `SOURCE_PATH` and `SOURCE_TEXT`."""
    hidden_paths, empty_paths = _list_hidden_and_empty_files(spark, prefix)
    binary_df = _scan(spark, prefix, hidden_paths, "binaryFile")
    text_df = binary_df.selectExpr(
        SOURCE_PATH, f"CAST(content AS STRING) AS {SOURCE_TEXT}"
    )
    if not empty_paths:
        return text_df
    empty_rows = [(_encode_uri_path(path), "") for path in empty_paths]
    return text_df.union(
        create_literal_df(spark, empty_rows, "path string, text string").coalesce(1)
    )


def has_files(spark: SparkSession, prefix: str) -> bool:
    """Return whether any file or directory path starts with the prefix."""
    return filesystem.has_glob_match(spark, _prefix_to_glob(prefix))


def fingerprint_files(spark: SparkSession, prefix: str) -> int:
    """Return a hash that changes when a file under the prefix is added, removed or rewritten."""
    return sum(
        int.from_bytes(hashlib.sha256(repr(file_info).encode()).digest())
        for use_mtime in (False, True)
        for file_info in filesystem.walk(spark, _prefix_to_glob(prefix), use_mtime)
    )


def _prefix_to_glob(prefix: str) -> str:
    return filesystem.escape_glob(prefix) + ("" if prefix.endswith("/") else "*")


def _list_hidden_and_empty_files(
    spark: SparkSession, prefix: str
) -> tuple[list[str], list[str]]:
    """Return the hidden and the empty input files, which a Spark scan of the prefix would skip."""
    hidden_paths, empty_paths = [], []
    for path, size, depth in filesystem.walk(spark, _prefix_to_glob(prefix)):
        *dir_names, file_name = path.split("/")[-depth - 1 :]
        if any(map(_NON_DATA_PATH.fullmatch, [*dir_names, file_name])):
            continue
        if not size:
            empty_paths.append(path)
        elif _HIDDEN_FILE.fullmatch(file_name) or any(
            map(_HIDDEN_FOLDER.fullmatch, dir_names)
        ):
            hidden_paths.append(path)
    return hidden_paths, empty_paths


def _scan(
    spark: SparkSession,
    prefix: str,
    hidden_paths: Sequence[str],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read the files, adding `SOURCE_PATH` and `_opens_file` (true in a file's first split)."""
    if not has_files(spark, prefix):
        raise FileNotFoundError(f"Nothing starts with {prefix}")

    def load(paths: list[str], source_path: Column, **extra_options: str) -> DataFrame:
        with scoped_settings(spark, WILDCARD_SETTINGS):
            df = spark.read.load(
                paths, file_format, recursiveFileLookup=True, **options, **extra_options
            )
        is_first_split = F.expr("_metadata.file_block_start = 0 AS _opens_file")
        return df.select("*", source_path.alias(SOURCE_PATH), is_first_split)

    visible_df = load([_prefix_to_glob(prefix)], F.col("_metadata.file_path"))
    if not hidden_paths:
        return visible_df
    # A ViewFs mount table scoped to this read exposes each hidden file in place under a visible
    # alias. The alias hex-encodes the real path and keeps the extension for codec detection.
    mount_table = f"hidden{uuid.uuid4().hex}"
    uris = map(_encode_uri_path, hidden_paths)
    aliases = {
        f"{uri.encode().hex()}.{re.split('[^a-z0-9]', uri)[-1]}": uri for uri in uris
    }
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
        for alias, uri in aliases.items()
    }
    source_path = F.expr("string(unhex(substring_index(_metadata.file_name, '.', 1)))")
    return visible_df.union(
        load(
            [f"viewfs://{mount_table}/{alias}" for alias in aliases],
            source_path,
            **links,
        )
    )


def _encode_uri_path(path: str) -> str:
    return quote(path, safe="/:@=")


def _is_header(header_lines: int) -> Column:
    """Flag the header lines of each file during the scan, without a shuffle.

    Spark's CSV reader can skip only one header line, and not a blank one. A task reads each split's
    lines contiguously and in order, so the header is at the start of the file's first split.
    The line text stays in the JVM; only a hash of the file path is sent to Python for counting.
    """

    def flag_headers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_hash, remaining = None, 0
        for path_hashes in batches:
            runs = pc.run_end_encode(path_hashes)
            start = 0
            flags = []
            for path_hash, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                if path_hash != current_hash:
                    current_hash = path_hash
                    remaining = 0 if path_hash is None else header_lines
                skip_count = min(remaining, end - start)
                flags += [
                    pa.repeat(True, skip_count),
                    pa.repeat(False, end - start - skip_count),
                ]
                remaining, start = remaining - skip_count, end
            yield pa.concat_arrays(flags)

    first_split_path_hash = F.when(F.col("_opens_file"), F.xxhash64(SOURCE_PATH))
    return F.arrow_udf(flag_headers, "boolean").asNondeterministic()(
        first_split_path_hash
    )
