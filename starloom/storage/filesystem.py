"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LISTING_THREADS = 16
_FOLDERS_PER_CALL = 64


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location, using the session's configuration."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that readers, writers and the catalog resolve identically."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path of a location, or None if it is not on the local file system."""
    fs, path = get_fs_and_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or directory."""
    fs, path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    fs, path = get_fs_and_path(spark, pattern)
    return _get_entry_attributes(spark, fs.globStatus(path), "getPath")


def walk(
    spark: SparkSession, pattern: str, times: bool = False
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, size and depth of every file at or under a glob match.

    Directories are listed in parallel batches, and files are streamed rather than accumulated.
    If `times` is set, yield the modification time in milliseconds instead of the size.
    """
    fs, root = get_fs_and_path(spark, pattern)
    split = getattr(spark._jvm, "java.util.regex.Pattern").compile("\0").split
    to_paths = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").stringToPath

    def extract_metadata(entries: JavaObject) -> list[tuple[str, ...]]:
        getters = (
            "getPath",
            "getModificationTime" if times else "getLen",
            "isDirectory",
        )
        return list(
            zip(*(_get_entry_attributes(spark, entries, getter) for getter in getters))
        )

    def list_entries(dirs: list[str]) -> list[tuple[str, ...]]:
        return extract_metadata(fs.listStatus(to_paths(split("\0".join(dirs)))))

    listings = [extract_metadata(fs.globStatus(root))]
    depth = 0
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while True:
            dirs = []
            for path, size, is_dir in chain.from_iterable(listings):
                if is_dir == "true":
                    dirs.append(path)
                else:
                    yield path, int(size), depth
            if not dirs:
                return
            offsets = range(0, len(dirs), _FOLDERS_PER_CALL)
            listings = pool.map(
                list_entries, [dirs[i : i + _FOLDERS_PER_CALL] for i in offsets]
            )
            depth += 1


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = get_fs_and_path(spark, location)
    fs.mkdirs(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else None
    return [
        child.rpartition("/")[2]
        for child in _get_entry_attributes(spark, entries, "getPath")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target path must not already exist."""
    fs, path = get_fs_and_path(spark, source)
    if not fs.rename(path, getattr(spark._jvm, "org.apache.hadoop.fs.Path")(target)):
        raise OSError(f"Could not move {source} to {target}")


def get_partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a mapping or configuration file."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_entry_attributes(
    spark: SparkSession, entries: JavaObject | None, getter: str
) -> list[str]:
    """Return one attribute of each listing entry as a string, avoiding a Py4J call per entry."""
    if not entries:
        return []
    collections_pkg = "org.apache.commons.collections4"
    jvm = spark._jvm
    transformer = getattr(
        jvm, f"{collections_pkg}.TransformerUtils"
    ).invokerTransformer(getter)
    iterator = getattr(jvm, f"{collections_pkg}.IteratorUtils").getIterator(entries)
    values = getattr(jvm, f"{collections_pkg}.CollectionUtils").collect(
        iterator, transformer
    )
    return (
        getattr(jvm, "org.apache.hadoop.util.StringUtils")
        .join("\0", values)
        .split("\0")
    )
