"""Tests for tables, databases, data lake storage and scratch directories."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.errors import LoadRejected
from starloom.jobs.loads import load_table
from starloom.operators.literals import create_literal_df
from starloom.schema import BIGINT, Field, TableSpec
from starloom.session import run_concurrently, scoped_settings
from starloom.storage import table as tables_module
from starloom.storage.database import Database
from starloom.storage.filesystem import escape_glob
from starloom.storage.lake import Lake, LakeTable
from starloom.storage.scratch import ScratchDirectory, get_checkpoint_dir
from starloom.storage.table import Table
from tests.compare import assert_same_rows

THINGS = TableSpec("things", (Field("id", BIGINT, required=True), Field("name")))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name]" / "things"), THINGS)


@pytest.fixture
def things(spark):
    return lambda *ids: create_literal_df(
        spark, [(i, f"#{i}") for i in ids], "a bigint, b string"
    )


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert (ids(table), table.loads(), table.rejects().count()) == ([], [], 0)


def test_partition_column_names_are_reserved(spark):
    with pytest.raises(ValueError, match="reserved"):
        Table(spark, "anywhere", TableSpec("t", (Field("Load"),)))


def test_append_accumulates_rows_and_replace_is_idempotent(table, things):
    for _ in range(2):
        table.append(things(1, 2))
    assert ids(table) == [1, 1, 2, 2]
    for _ in range(2):
        table.replace(things(3))
    assert ids(table) == [3]


def test_rewriting_named_load_replaces_its_rows_and_rejects(table, things):
    table.append(things(9), "other")
    table.append(things(1, None), "2018/11 a:b")
    assert_same_rows(
        table.rejects(), [(None, '{"name":"#None"}', "missing", "id", "2018/11 a:b")]
    )
    table.append(things(2), "2018/11 a:b")
    assert (ids(table), table.rejects().count()) == ([2, 9], 0)
    table.append(things(), "2018/11 a:b")
    assert (ids(table), table.loads()) == ([9], ["2018/11 a:b", "other"])


def test_empty_load_is_committed(table, things):
    table.append(things(), "007/%41")
    assert table.loads() == ["007/%41"]


@pytest.mark.parametrize("first_write", [Table.append, Table.replace])
def test_replace_with_empty_df_empties_table(table, things, first_write):
    first_write(table, things(1))
    table.replace(things())
    assert ids(table) == []
    assert table.spark.read.parquet(escape_glob(table.data_location)).columns[:2] == [
        "id",
        "name",
    ]


@pytest.mark.parametrize("first_write", [Table.append, Table.replace])
@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, things, first_write, write):
    first_write(table, things(1))
    with pytest.raises(LoadRejected, match='"reason":"missing","field":"id"'):
        write(table, things(2, None, 3), strict=True)
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(50).selectExpr("id", "IF(id = 49, raise_error('lost'), 'x')"),
        )
    assert (ids(table), len(table.loads()), table.rejects().count()) == ([1], 1, 0)


@pytest.mark.parametrize("first_write", [Table.append, Table.replace])
def test_replace_can_read_from_target_table(table, things, first_write):
    first_write(table, things(1, 2))
    table.replace(table.read().selectExpr("id * 10", "name"))
    assert ids(table) == [10, 20]


def test_replace_and_truncate_preserve_unrelated_files(table, things):
    table.append(things(1, None))
    notes_path = Path(table.location, "notes.txt")
    notes_path.write_text("mine")
    table.replace(things(None, None))
    assert (ids(table), table.rejects().count()) == ([], 2)
    table.truncate()
    assert (table.loads(), table.rejects().count(), notes_path.read_text()) == (
        [],
        0,
        "mine",
    )


def test_replace_loads_preserves_other_loads(table, things):
    for i, load in enumerate("abc"):
        table.append(things(i), load)
    table.replace_loads(things(7).selectExpr("*", "'a' AS load"), ["a", "b"])
    assert_same_rows(table.read_with_loads(), [(7, "#7", "a"), (2, "#2", "c")])


def test_identity_keys_are_contiguous_across_loads(spark, tmp_path):
    spec = TableSpec(
        "t", (Field("id", BIGINT), Field("note"), Field("name", required=True))
    )
    names_df = spark.range(0, 300, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, NULL, string(id))"
    )
    for load in ("first", "second"):
        table = Table(spark, str(tmp_path), spec)
        table.insert(names_df, ["name"], identity="id", load=load)
    stored_rows = table.read_with_loads().orderBy("id").collect()
    assert [row.id for row in stored_rows] == list(range(400))
    assert [row.load for row in stored_rows] == ["first"] * 200 + ["second"] * 200
    assert {row.note for row in stored_rows} == {None}
    assert table.rejects().count() == 200
    with pytest.raises(ValueError, match="Cannot insert"):
        table.insert(names_df, ["id"], identity="id")


def test_database_create_is_idempotent_and_drop_affects_only_own_tables(
    spark, tmp_path, things
):
    database = Database(spark, str(tmp_path), [THINGS]).drop().create()
    other_database = Database(
        spark, str(tmp_path), [TableSpec("others", THINGS.fields)]
    ).create()
    database["things"].append(things(1))
    other_database["others"].append(things(2))
    assert_same_rows(spark.table(database.create()["things"].sql_name), [(1, "#1")])

    database.drop()
    assert not spark.catalog.tableExists(database["things"].sql_name)
    assert spark.table(database.create()["things"].sql_name).count() == 0
    assert_same_rows(spark.table(other_database["others"].sql_name), [(2, "#2")])


def test_schema_change_requires_reset(spark, tmp_path, things):
    Database(spark, str(tmp_path), [THINGS]).create()["things"].append(things(1))
    altered_database = Database(
        spark, str(tmp_path), [TableSpec("things", (Field("title"),))]
    )
    with pytest.raises(ValueError, match="reset it to change them"):
        altered_database.create()
    assert altered_database.reset().sql("SELECT * FROM things").columns == ["title"]


def test_create_recovers_existing_data_after_catalog_entry_is_dropped(
    spark, tmp_path, things
):
    Database(spark, str(tmp_path), [THINGS], "before").create()["things"].append(
        things(1)
    )
    spark.sql("DROP DATABASE before CASCADE")
    new_database = Database(spark, str(tmp_path), [THINGS], "after").create()
    assert_same_rows(new_database.sql("SELECT * FROM things"), [(1, "#1")])


def test_sql_reads_latest_table_data_and_ignores_same_named_temp_view(
    spark, tmp_path, things
):
    database = Database(spark, str(tmp_path), [THINGS]).create()
    spark.range(5).createOrReplaceTempView("things")
    query = "WITH doubled AS (SELECT id * 2 AS n FROM things) SELECT sum(n) FROM doubled -- all\n;"
    for expected_total in (2, 4):
        database["things"].append(things(1))
        assert database.sql(query).first()[0] == expected_total


def test_lake_round_trips_special_partition_values_and_drops_stale_partitions(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), [LakeTable(THINGS, ("name",))])
    names = [
        " ",
        "007",
        "a/b=%41",
        "é" * 200,
        "__HIVE_DEFAULT_PARTITION__",
        "x._COPYING_",
        "\0",
    ]
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        lake.replace("things", create_literal_df(spark, [(0, "stale")], THINGS.ddl))
        lake.replace(
            "things",
            create_literal_df(spark, enumerate([*names, "", None]), THINGS.ddl),
        )
    assert_same_rows(lake.read("things"), list(enumerate([*names, None, None])))
    assert (tmp_path / "things_table.parquet" / "name=007").is_dir()


def test_uncommitted_load_is_ignored_and_rewritten_on_retry(table, things):
    table.append(things(9), "earlier")
    things(1).toDF("id", "name").write.parquet(f"{table.data_location}/load=run")
    assert (ids(table), table.loads(), table.has_load("run")) == (
        [9],
        ["earlier"],
        False,
    )
    load_table(table, things(1, 2, 3), load="run")
    assert ids(table) == [1, 2, 3, 9]


@pytest.mark.parametrize("first_write", [Table.append, Table.replace])
@pytest.mark.parametrize(
    ("owner", "step", "left"),
    [(Table, "_mark_finished", 1), (tables_module, "write_nothing", 2)],
)
def test_replace_is_atomic_on_crash(
    spark, tmp_path, things, monkeypatch, first_write, owner, step, left
):
    def crash(*args):
        raise OSError("power cut")

    database = Database(spark, str(tmp_path), [THINGS]).create()
    table = database["things"]
    first_write(table, things(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(owner, step, crash)
        table.replace(things(2))
    assert ids(table) == [left]
    assert_same_rows(database.sql("SELECT id, '{x}' FROM things"), [(left, "{x}")])
    table.replace(things(3))
    assert_same_rows(spark.table(table.sql_name).select("id"), [(3,)])


def test_replace_loads_is_atomic_when_reading_from_target_loads(
    table, things, monkeypatch
):
    original_mark_finished = Table._mark_finished

    def crash_on_second_load(self, name):
        if name.startswith("b"):
            raise OSError("power cut")
        original_mark_finished(self, name)

    def multiply_ids():
        table.replace_loads(
            table.read_with_loads().selectExpr("id * 10", "name", "load"), "ab"
        )

    table.append(things(1), "a")
    table.append(things(2), "b")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_mark_finished", crash_on_second_load)
        multiply_ids()
    assert (ids(table), table.loads()) == ([1, 2], ["a", "b"])
    for _ in range(2):
        multiply_ids()
    assert_same_rows(table.read_with_loads().drop("name"), [(100, "a"), (200, "b")])


def test_retried_insert_generates_same_identity_keys(table, things):
    for _ in range(2):
        table.insert(things(7, 8, 9).select("b"), ["name"], identity="id", load="run")
    assert ids(table) == [0, 1, 2]


def test_rejects_database_name_registered_to_another_location(spark, tmp_path):
    Database(spark, f"{tmp_path}/one [é]", [THINGS], "taken").create().create()
    for operation in (Database.create, Database.drop):
        with pytest.raises(ValueError, match="already stands for"):
            operation(Database(spark, f"{tmp_path}/two", [THINGS], "taken"))


def test_failed_lake_write_preserves_existing_table(spark, tmp_path, things):
    lake = Lake(spark, str(tmp_path), [LakeTable(THINGS)])
    lake.replace("things", things(1))
    with pytest.raises(PySparkException):
        failing_df = spark.range(9).selectExpr(
            "id", "IF(id = 8, raise_error('lost'), '')"
        )
        lake.replace("things", failing_df)
    lake.replace("things", lake.read("things").union(things(2)))
    assert_same_rows(lake.read("things"), [(1, "#1"), (2, "#2")])
    assert not list(tmp_path.glob("_building/*"))


def test_lake_partition_dirs_use_original_values_within_name_length_limit(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), [LakeTable(THINGS, ("name",))])
    names = ["x" * 250, "%" * 83, "x" * 251, "%" * 84]
    lake.replace("things", create_literal_df(spark, enumerate(names), THINGS.ddl))
    assert_same_rows(lake.read("things"), list(enumerate(names)))
    raw_rows = spark.read.parquet(lake.location("things")).orderBy("id").collect()
    assert [row.name in names for row in raw_rows] == [True, True, False, False]


def test_scratch_directory_uses_checkpoint_dir_and_removes_only_own_files(spark):
    retained_df = ScratchDirectory(spark).materialize(spark.range(3))
    with ScratchDirectory(spark) as scratch:
        assert scratch.folder("x").startswith(get_checkpoint_dir(spark))
        file = Path(
            scratch.materialize(spark.range(2)).inputFiles()[0].removeprefix("file:")
        )
        assert file.exists()
    assert not file.exists()
    assert retained_df.count() == 3


def test_default_setting_does_not_override_user_setting(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with scoped_settings(spark, {key: "1m"}, unless_set=True):
        with scoped_settings(spark, {key: "2m"}, unless_set=True):
            assert spark.conf.get(key) == "1m"
    assert spark.conf.get(key, None) is None


def test_concurrent_writes_leave_session_settings_unchanged(spark, tmp_path, things):
    original_settings = spark.conf.getAll
    tables = [Table(spark, str(tmp_path / str(i)), THINGS) for i in range(4)]
    run_concurrently(
        spark, *(lambda table=table: table.append(things(1)) for table in tables)
    )
    assert spark.conf.getAll == original_settings


def test_small_lake_partitions_match_spark_dir_names_and_have_one_file_each(
    spark, tmp_path
):
    spec = TableSpec("things", (*THINGS.fields, Field("size", BIGINT)))
    names = [None, "", "..", "é イ", *(f"a{chr(code)}" for code in range(1, 128))]
    rows = [(i % 3 or None, name, i) for i, name in enumerate(names)] + [
        (-1, "big", 0)
    ] * 25
    df = create_literal_df(spark, rows, spec.ddl)
    lake = Lake(
        spark, str(tmp_path / "odd [name] 100%"), [LakeTable(spec, ("id", "name"))]
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        lake.replace("things", df)
    assert_same_rows(
        lake.read("things"), [(key, name or None, size) for key, name, size in rows]
    )

    lake_dir = Path(lake.location("things"))
    spark_dir = tmp_path / "plain"
    df.write.partitionBy("id", "name").parquet(str(spark_dir))
    expected = sorted(folder.relative_to(spark_dir) for folder in spark_dir.glob("*/*"))
    assert (
        sorted(file.parent.relative_to(lake_dir) for file in lake_dir.glob("*/*/*"))
        == expected
    )
