"""Tests for reading lake tables with a large number of partition directories."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.jobs.lake import open_lake
from starloom.operators.literals import create_literal_df
from starloom.plans.lake import SONGS
from starloom.session import scoped_settings
from starloom.storage.writing import FINISHED_MARKER
from tests.compare import assert_same_rows

SINGLE_ROW_PARTITION_DATA = [
    (f"S{i}", "Alpha", f"A{i}", 2000 + i % 3, i / 7) for i in range(1100)
]


def stored(spark, root, songs):
    lake = open_lake(spark, f"{root}/odd [name]")
    lake.replace("songs", create_literal_df(spark, songs, SONGS.spec.ddl))
    return lake


def test_many_partition_read_returns_all_rows_without_collecting_file_paths(
    spark, tmp_path
):
    artist_ids = [
        None,
        " ",
        "007",
        "a/b=c",
        "%41+",
        "é\n",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    edge_cases = [
        (None, "", artist, year, None)
        for artist in artist_ids
        for year in (None, -1, -1)
    ]
    skewed_rows = [(f"P{i}", f"Take {i}", "busy", 0, 1.0) for i in range(25_000)]
    lake = stored(
        spark,
        tmp_path,
        [*SINGLE_ROW_PARTITION_DATA, *edge_cases, *skewed_rows, ("S", "T", "", 0, 2.0)],
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        songs_df = lake.read("songs")
        assert songs_df.inputFiles() == []
        assert songs_df.rdd.getNumPartitions() == max(
            8, spark.sparkContext.defaultParallelism
        )
    assert songs_df.dtypes == create_literal_df(spark, [], SONGS.spec.ddl).dtypes
    assert_same_rows(
        songs_df,
        [
            *SINGLE_ROW_PARTITION_DATA,
            *edge_cases,
            *skewed_rows,
            ("S", "T", None, 0, 2.0),
        ],
    )


def test_many_partition_read_prunes_partitions_and_opens_only_committed_files(
    spark, tmp_path
):
    lake = stored(spark, tmp_path, SINGLE_ROW_PARTITION_DATA)
    root = Path(lake.location("songs"))
    # Simulate a partially written temp file and a corrupt Parquet file.
    (root / "year=2001/artist_id=A1/.part-begun.parquet.7").write_text("cut short")
    (root / "year=2001/artist_id=A4/part-broken.parquet").write_text("cut short")
    songs_df = lake.read("songs")
    assert_same_rows(songs_df.filter("year = 2000"), SINGLE_ROW_PARTITION_DATA[::3])
    with pytest.raises(PySparkException):
        songs_df.collect()
    (root / "year=2001/artist_id=A4/part-broken.parquet").write_text("")
    assert songs_df.count() == len(SINGLE_ROW_PARTITION_DATA)
    (root / FINISHED_MARKER).unlink()
    with pytest.raises(PySparkException, match="not complete"):
        songs_df.count()
