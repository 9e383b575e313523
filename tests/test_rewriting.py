"""Tests for file compaction and listener erasure, including recovery from interrupted jobs."""

from collections import Counter
from itertools import count

import pytest

from starloom.maintenance.files import compact, erase_listeners
from starloom.operators.literals import create_literal_df
from starloom.schema import BIGINT, Field, TableSpec
from starloom.storage import filesystem
from starloom.storage.lake import Lake, LakeTable
from starloom.storage.table import Table
from tests.compare import assert_same_rows

PLAYS = TableSpec("plays", (Field("id", BIGINT), Field("user_id"), Field("place")))
ROWS = [
    (0, "7", "a /%é"),
    (1, "007", "gone"),
    (2, "8", "a /%é"),
    (3, None, None),
    (4, "7x", None),
]


@pytest.fixture
def lake(spark, tmp_path):
    unpartitioned = LakeTable(TableSpec("plain", PLAYS.fields))
    data_lake = Lake(
        spark, f"{tmp_path}/my lake", [LakeTable(PLAYS, ("place",)), unpartitioned]
    )
    for name in data_lake.names:
        data_lake.replace(name, create_literal_df(spark, ROWS, PLAYS.ddl))
    return data_lake


def test_compaction_preserves_rows_and_loads_and_limits_file_count_and_size(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "plays"), PLAYS)
    for load, size in (("large", 1000), ("small", 40)):
        ids_df = spark.range(0, size, numPartitions=12)
        table.append(ids_df.selectExpr("id % 2", "'7'", "NULL"), load)
    expected = table.read_with_loads().collect()
    compact(spark, table.location, 300)
    assert_same_rows(table.read_with_loads(), expected)

    stored_df = spark.read.parquet(table.location)
    file_stats = stored_df.groupBy("load", "_metadata.file_path").count().collect()
    files_per_load = Counter(file.load for file in file_stats)
    assert files_per_load["small"] == 1 and 4 <= files_per_load["large"] <= 8
    assert max(file["count"] for file in file_stats) <= 300
    files_before = set(table.read().inputFiles())
    compact(spark, table.location, 300)
    assert set(table.read().inputFiles()) == files_before


def test_erasure_rewrites_only_affected_partitions(spark, lake):
    unaffected_files = {
        file for file in lake.read("plays").inputFiles() if "DEFAULT" in file
    }
    for _ in range(2):
        erase_listeners(lake, spark.range(7, 8).toDF("user_id"), lake.names)
    for name in lake.names:
        assert_same_rows(lake.read(name), ROWS[2:])
    assert unaffected_files < set(lake.read("plays").inputFiles())


@pytest.mark.parametrize(
    ("step", "calls"), [("move", 0), ("move", 1), ("write_text", 1), ("write_text", 3)]
)
def test_interrupted_erasure_preserves_rows_of_other_listeners(
    spark, lake, monkeypatch, step, calls
):
    original_fn = getattr(filesystem, step)
    call_counter = count()
    listeners_df = spark.range(7, 8).toDF("user_id")

    def fail_after_n_calls(*args):
        if next(call_counter) >= calls:
            raise OSError("power cut")
        original_fn(*args)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="power cut"):
        patcher.setattr(filesystem, step, fail_after_n_calls)
        erase_listeners(lake, listeners_df, ["plays"])
    erase_listeners(lake, listeners_df, ["plays"])
    assert_same_rows(lake.read("plays"), ROWS[2:])
