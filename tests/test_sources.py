"""Tests for selecting, reading and staging source files."""

import gzip
import json
from datetime import datetime

import pytest

from starloom.errors import LoadRejected
from starloom.operators.literals import create_literal_df
from starloom.schema import INT, Field, TableSpec
from starloom.session import scoped_settings
from starloom.sources.files import read_lines, read_whole_files
from starloom.sources.inference import read_json_fields
from starloom.sources.inventory import render_key_template, select_files
from starloom.sources.staging import DelimitedSource, JsonSource, stage
from starloom.storage.table import Table
from tests.compare import assert_same_rows
from tests.samples import get_executed_plan, write_file

PEOPLE = TableSpec("people", (Field("firstName"), Field("age", INT)))


@pytest.fixture
def people(spark, tmp_path):
    return Table(spark, str(tmp_path / "people"), PEOPLE)


def texts(lines_df):
    return sorted(row["_text"] for row in lines_df.collect())


def test_prefix_selects_all_matching_files(spark, tmp_path):
    paths = [
        "log_data/2018/11/a.json",
        "log_data/k=v/b",
        "log_data2.json",
        "other/log_data.json",
    ]
    for path in paths:
        write_file(tmp_path / "[x]" / path, path)
    assert texts(read_lines(spark, f"{tmp_path}/[x]/log_data")) == paths[:3]
    assert texts(read_lines(spark, f"{tmp_path}/[x]/log_data/")) == paths[:2]
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/[x]/song_data")


def test_inventory_selects_same_files_as_readers(spark, tmp_path):
    paths = [
        "s/A/B/1.json",
        "s/A/B/2.json.bak",
        "s/A/B/redo/3.json",
        "s/AA/B/4.json",
        "t/s/A/5.json",
    ]
    for path in paths:
        write_file(tmp_path / path, {"path": path})
    files_df = create_literal_df(
        spark, [(path, "") for path in paths], "file_path string, file_text string"
    )
    by_prefix = [
        (json.loads(text)["path"],)
        for text in texts(read_lines(spark, f"{tmp_path}/s/A"))
    ]
    by_pattern = read_json_fields(spark, f"{tmp_path}/s/*/*/*.json", "path string")
    assert_same_rows(
        select_files(files_df, prefixes=["s/A"]).select("file_path"), by_prefix
    )
    assert_same_rows(
        select_files(files_df, patterns=["s/*/*/*.json"]).select("file_path"),
        by_pattern,
    )


def test_render_key_template_matches_for_run_prefix(spark):
    template = "it's/{run_id}/{execution_date:%Y/%m/%d-%H%M%S day %j}/{{x}}"
    run = {"run_id": 7, "execution_date": datetime(2019, 3, 10, 2, 30, 5)}
    runs_df = create_literal_df(
        spark, [run.values()], "run_id bigint, execution_date timestamp_ntz"
    )
    rendered = runs_df.select(render_key_template(template)).first()[0]
    assert rendered == JsonSource(template).for_run(**run).prefix
    with pytest.raises(ValueError, match="%B"):
        render_key_template("{execution_date:%B}")


def test_json_keys_must_match_lowercase_column_names(tmp_path, people):
    write_file(
        tmp_path / "in", {"firstName": "A", "age": "39", "more": 1}, {"firstname": "B"}
    )
    stage(people, JsonSource(f"{tmp_path}/in"))
    assert_same_rows(people.read(), [(None, 39), ("B", None)])


def test_jsonpaths_map_nested_fields_to_columns_by_position(tmp_path, people):
    write_file(
        tmp_path / "map", {"jsonpaths": ["$.who['first name']", "$['a']['b'][1]"]}
    )
    write_file(
        tmp_path / "in", {"a": {"b": [1, 2]}, "who": {"first name": "A"}}, {"a": 5}
    )
    stage(people, JsonSource(f"{tmp_path}/in", f"{tmp_path}/map"))
    assert_same_rows(people.read(), [("A", 2), (None, None)])


def test_jsonpaths_count_must_match_column_count(tmp_path, people):
    write_file(tmp_path / "map", {"jsonpaths": ["$.a"]})
    with pytest.raises(ValueError, match="has 1 paths, but people has 2 columns"):
        stage(people, JsonSource(f"{tmp_path}/in", f"{tmp_path}/map"))


def test_quarantines_lines_that_are_not_a_single_json_object(tmp_path, people):
    # Synthetic malformed records.
    malformed = [
        '{"age": 1',
        "{} {}",
        "{},{}",
        "{}]",
        "{},0]",
        "[{}]",
        "{'age': 1}",
        '{"age": NaN}',
    ]
    write_file(tmp_path / "in", '\t{"age": 1} \r', " ", *malformed)
    for _ in range(2):
        stage(people, JsonSource(f"{tmp_path}/in"))
    assert_same_rows(people.read(), [(None, 1)])
    expected = [(" ", "blank"), *((text, "malformed") for text in malformed)]
    assert_same_rows(people.rejects().select("text", "reason"), expected)
    assert {row.path for row in people.rejects().collect()} == {f"file:{tmp_path}/in"}


def test_strict_load_fails_on_invalid_record_and_leaves_table_unchanged(
    tmp_path, people
):
    write_file(tmp_path / "in/good", {"age": 1})
    stage(people, JsonSource(f"{tmp_path}/in"), strict=True)
    write_file(tmp_path / "in/worse", {"age": 2}, {"age": "old"})
    with pytest.raises(LoadRejected, match="in/worse.*wrong_type"):
        stage(people, JsonSource(f"{tmp_path}/in"), strict=True)
    assert_same_rows(people.read(), [(None, 1)])


def test_one_per_file_accepts_multiline_json_and_requires_exactly_one_object(
    tmp_path, people
):
    write_file(
        tmp_path / "in/é %20/pretty", json.dumps({"firstname": "A", "age": 1}, indent=2)
    )
    write_file(tmp_path / "in/two", {"age": 2}, {"age": 3})
    write_file(tmp_path / "in/empty")
    stage(people, JsonSource(f"{tmp_path}/in", one_per_file=True))
    assert_same_rows(people.read(), [("A", 1)])
    rejects_df = people.rejects().selectExpr("substring_index(path, '/', -1)", "reason")
    assert_same_rows(rejects_df, [("two", "malformed"), ("empty", "blank")])


@pytest.mark.parametrize("header_lines", [0, 1, 2])
def test_delimited_source_skips_headers_and_treats_quotes_as_data(
    tmp_path, people, header_lines
):
    header = ["", "name;5"][:header_lines]
    write_file(tmp_path / "in/a", *header, '"A\\;1\r', ";", "B", '"C;D";3')
    write_file(tmp_path / "in/b", *header, "E;2.0")
    stage(people, DelimitedSource(f"{tmp_path}/in", ";", header_lines))
    assert_same_rows(people.read(), [('"A\\', 1), ("", None), ("E", 2)])
    assert_same_rows(people.rejects().select("reason"), [("field_count",)] * 2)


def test_headers_are_skipped_once_in_split_and_compressed_files(spark, tmp_path):
    body = [f"line {i:04d}" for i in range(500)]
    write_file(tmp_path / "in/plain", "h1", "h2", "h3", *body)
    (tmp_path / "in/packed.gz").write_bytes(
        gzip.compress((tmp_path / "in/plain").read_bytes())
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with scoped_settings(spark, small_split_settings):
        assert texts(read_lines(spark, f"{tmp_path}/in", header_lines=3)) == sorted(
            body * 2
        )


def test_schema_inference_handles_missing_keys_quoted_numbers_and_case_variants(
    spark, tmp_path
):
    write_file(
        tmp_path / "a.json", {"userId": 7, "ts": "12"}, {"userid": "x", "ts": 13}
    )
    df = read_json_fields(
        spark, f"{tmp_path}/*.json", "userId string, ts bigint, never double"
    )
    assert_same_rows(df, [("7", 12, None), (None, 13, None)])


def test_schema_inference_preserves_integer_ids_mixed_with_floats(spark, tmp_path):
    records = [{"user": 7, "session": 2**53 + 1}, {"user": 1.5, "session": 2.0}]
    write_file(tmp_path / "a.json", *records)
    df = read_json_fields(spark, f"{tmp_path}/*.json", "user string, session bigint")
    assert_same_rows(df, [("7", 2**53 + 1), ("1.5", 2)])


def test_schema_inference_rejects_records_that_are_not_json_objects(spark, tmp_path):
    write_file(tmp_path / "pretty.json", json.dumps({"title": "A"}, indent=2))
    with pytest.raises(LoadRejected, match="pretty.json"):
        read_json_fields(spark, f"{tmp_path}/*.json", "title string")
    assert_same_rows(
        read_json_fields(spark, f"{tmp_path}/*.json", "title string", True), [("A",)]
    )


@pytest.mark.parametrize("one_per_file", [False, True])
@pytest.mark.parametrize("prefix", ["in", "in/"])
def test_loads_hidden_files_but_skips_marker_files(
    tmp_path, people, prefix, one_per_file
):
    names = [
        "x.json",
        "_y.json",
        ".z.json",
        "_redo/w.json",
        "a/.b/é %20[1]",
        "_k=v/c",
        "_metadata",
    ]
    for name in [*names, "_SUCCESS", "_temporary/0/part", ".gone.json.crc"]:
        write_file(tmp_path / "in" / name, {"firstname": name})
    write_file(tmp_path / "in/_bad", "a made-up line that is no JSON")
    stage(people, JsonSource(f"{tmp_path}/{prefix}", one_per_file=one_per_file))
    assert_same_rows(people.read(), [(name, None) for name in names])
    assert [row.path for row in people.rejects().collect()] == [
        f"file:{tmp_path}/in/_bad"
    ]


def test_reads_compressed_hidden_file_with_header(spark, tmp_path):
    write_file(tmp_path / "in/plain", "header", "a")
    (tmp_path / "in/_packed.gz").write_bytes(gzip.compress(b"header\nb\n"))
    assert texts(read_lines(spark, f"{tmp_path}/in", header_lines=1)) == ["a", "b"]


def test_read_whole_files_avoids_shuffle_and_local_table_scan(spark, tmp_path):
    for name in "abc":
        write_file(tmp_path / "in" / name, name)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(read_whole_files(spark, f"{tmp_path}/in"))
    assert "Exchange" not in plan and "LocalTableScan" not in plan
