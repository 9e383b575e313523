"""Tests for the shuffle, storage and re-read costs that limit job scalability."""

from datetime import datetime
from pathlib import Path

import pytest

from starloom.jobs import lake, loads
from starloom.jobs.gated import GatedRun, catch_up, gated_database
from starloom.jobs.retry import FAST_RETRY_POLICY
from starloom.operators.literals import create_literal_df
from starloom.plans import gated
from starloom.quality.checks import Check
from starloom.schema import Field, TableSpec
from starloom.session import scoped_settings
from starloom.sources.staging import JsonSource
from starloom.storage.table import Table
from tests.compare import assert_same_rows
from tests.samples import (
    EVENTS,
    JSON_PATHS_FILE,
    SONGS,
    ANONYMOUS_PLAY,
    get_executed_plan,
    make_log_df,
    make_play,
    write_file,
)


def test_song_job_rerun_leaves_one_file_per_partition(spark, tmp_path):
    data_lake = lake.open_lake(spark, f"{tmp_path}/lake")
    for songs in (SONGS, SONGS[:3]):
        write_file(tmp_path / "songs/all.json", *songs)
        lake.run_song_job(data_lake, f"{tmp_path}/songs/*.json")
    songs_df = data_lake.read("songs").select("song_id", "artist_id", "year")
    assert_same_rows(
        songs_df, [("S1", "A1", 2001), ("S1", "A1", 2001), ("S2", "A1", 0)]
    )
    root = Path(data_lake.location("songs"))
    partition_dirs = sorted(
        str(file.parent.relative_to(root)) for file in root.glob("*/*/*")
    )
    assert partition_dirs == ["year=0/artist_id=A1", "year=2001/artist_id=A1"]


def test_play_ids_are_computed_after_catalog_join(spark):
    ddl = "title string, artist_name string, duration double, song_id string, artist_id string"
    catalog_df = create_literal_df(spark, [("Alpha", "Ann", 200.0, "S1", "A1")], ddl)
    log_df = make_log_df(
        spark, [make_play(song="Alpha", artist="Ann", length=200.0), make_play()]
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = gated.songplays(log_df, catalog_df)
        after_shuffle, before_shuffle = get_executed_plan(fact_df).split("Exchange", 1)
    assert "playid" in after_shuffle and "playid" not in before_shuffle
    id_check_df = fact_df.selectExpr("song_id", "playid = md5('11970-01-01 00:00:00')")
    assert_same_rows(id_check_df, [("S1", True), (None, True)])


def test_restart_reparses_log_only_if_source_or_staging_changed(spark, tmp_path):
    write_file(tmp_path / "log/a.json", EVENTS[0])
    write_file(tmp_path / "songs/a.json", SONGS[0])
    log = JsonSource(f"{tmp_path}/log", JSON_PATHS_FILE)
    songs = JsonSource(f"{tmp_path}/songs")
    database = gated_database(spark, f"{tmp_path}/out")

    def stage_events(run_id):
        GatedRun(
            database, log, songs, datetime(2018, 11, 1), run_id, retry=FAST_RETRY_POLICY
        ).stage()
        return database["staging_events"].read()

    initial_files = stage_events("first").inputFiles()
    assert stage_events("first").inputFiles() == initial_files
    assert stage_events("second").inputFiles() != initial_files
    write_file(tmp_path / "log/a.json", {**EVENTS[0], "userId": "2"})
    assert_same_rows(stage_events("second").select("userid"), [(2,)])
    database["staging_events"].truncate()
    assert_same_rows(stage_events("second").select("userid"), [(2,)])


def test_staged_catalog_is_reused_on_restart_and_overwritten_by_new_run(
    spark, tmp_path
):
    write_file(tmp_path / "log/a.json", EVENTS[0])
    write_file(tmp_path / "songs/a.json", SONGS[0])
    log = JsonSource(f"{tmp_path}/log", JSON_PATHS_FILE)
    songs = JsonSource(f"{tmp_path}/songs")
    database = gated_database(spark, f"{tmp_path}/out")

    def stage_songs(run_id):
        GatedRun(
            database, log, songs, datetime(2018, 11, 1), run_id, retry=FAST_RETRY_POLICY
        ).stage()
        return database["staging_songs"].read()

    initial_files = stage_songs("first").inputFiles()
    assert stage_songs("first").inputFiles() == initial_files
    assert stage_songs("second").inputFiles() != initial_files
    write_file(tmp_path / "songs/b.json", SONGS[1], SONGS[4])
    assert_same_rows(
        stage_songs("second").select("song_id"), [("S1",), ("S1",), (None,)]
    )


@pytest.mark.parametrize("checks", [None, [Check("has_rows", "SELECT 99", "gt", 0)]])
def test_report_reuses_quality_gate_fact_count_when_available(
    spark, tmp_path, monkeypatch, checks
):
    counted, original_count = [], Table.count
    monkeypatch.setattr(
        Table, "count", lambda x: counted.append(x.spec.name) or original_count(x)
    )
    # The malformed JSON line is synthetic test data.
    write_file(
        tmp_path / "log/a.json",
        *EVENTS,
        ANONYMOUS_PLAY,
        {**EVENTS[0], "song": None},
        "{",
        "",
    )
    write_file(tmp_path / "songs/a.json", *SONGS)
    log = JsonSource(f"{tmp_path}/log", JSON_PATHS_FILE)
    songs = JsonSource(f"{tmp_path}/songs")
    database = gated_database(spark, f"{tmp_path}/out")
    run_date = datetime(2018, 11, 1)
    report_df = catch_up(
        database, log, songs, [run_date], checks=checks, retry=FAST_RETRY_POLICY
    )
    assert report_df.collect() == [(run_date, None, 8, 7, 7)]
    assert ("songplays" in counted) == bool(checks)


def test_table_count_uses_parquet_aggregate_pushdown(spark, tmp_path, monkeypatch):
    spec = TableSpec("names", (Field("id", required=True), Field("name")))
    table = Table(spark, f"{tmp_path}/odd [name]", spec)
    df = create_literal_df(
        spark, [("1", None), ("1", None), ("2", ""), (None, "a")], spec.ddl
    )
    assert table.count() == 0
    table.append(df.filter("id IS NULL"))
    assert table.count() == 0
    for load_id in ("a/1", "a/1", "b"):
        table.append(df, load_id)

    plans, original_first = [], type(df).first
    monkeypatch.setattr(
        type(df),
        "first",
        lambda x: plans.append(get_executed_plan(x)) or original_first(x),
    )
    assert table.count() == table.read().count() == 6
    assert "PushedAggregation: [COUNT(*)]" in plans[0]


def test_dimension_non_empty_check_avoids_shuffle(spark, tmp_path, monkeypatch):
    checks = []
    monkeypatch.setattr(loads, "enforce", checks.extend)
    table = Table(spark, str(tmp_path), TableSpec("names", (Field("id"),)))
    loads.load_dimension_checked(table, spark.range(40, numPartitions=4))
    metric_df = checks[0].rows.selectExpr(checks[0].sql)
    assert "Exchange" not in get_executed_plan(metric_df)
    assert metric_df.collect() == [(1,)]


def test_hash_keys_are_compressed_unless_session_overrides_codec(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableSpec("keys", (Field("playid"),)))

    def measure_bytes_per_row(load_id):
        table.append(
            spark.range(50_000).selectExpr("md5(string(id))").coalesce(1), load_id
        )
        return (
            sum(
                file.stat().st_size
                for file in tmp_path.glob(f"*/*={load_id}/*.parquet")
            )
            / 50_000
        )

    assert measure_bytes_per_row("usual") < 20
    with scoped_settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        assert measure_bytes_per_row("plain") > 32
