"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from starloom.cli import main
from starloom.jobs.gated import gated_database
from starloom.plans.events import LOG_KEYS
from starloom.plans.gated import STAGING_SONGS
from tests.samples import EVENTS, JSON_PATHS_FILE, SONGS, write_file, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on the sample inputs and returns its exit code."""
    write_inputs(tmp_path)

    def run_command(name, *args, log="log_data"):
        inputs = ["--log", f"{tmp_path}/{log}", "--songs", f"{tmp_path}/song_data"]
        return main(
            [
                name,
                *inputs,
                "--log-json-paths",
                JSON_PATHS_FILE,
                *output(tmp_path),
                *args,
            ]
        )

    return run_command


def output(tmp_path):
    return ["--output", f"{tmp_path}/output"]


def count_stored_songplays(spark, tmp_path):
    return (
        spark.read.schema("level string")
        .parquet(f"{tmp_path}/output/songplays")
        .count()
    )


def test_warehouse_sql_load_and_reset(spark, run, tmp_path, capsys):
    assert main(["create-tables", *output(tmp_path)]) == 0
    assert run("warehouse") == 0
    main(["sql", *output(tmp_path), "SELECT count(*) * 111 FROM songplays"])
    assert "333" in capsys.readouterr().out
    paid_plays_query = "SELECT * FROM songplays WHERE level = 'paid'"
    main(["load", *output(tmp_path), "--replace", "songplays", paid_plays_query])
    assert count_stored_songplays(spark, tmp_path) == 2
    main(["create-tables", "--reset", *output(tmp_path)])
    assert count_stored_songplays(spark, tmp_path) == 0


def test_strict_gated_run_exits_with_error_and_can_be_resumed(spark, run, tmp_path):
    assert run("gated", "--execution-date", "2019-01-12T05:00", "--strict") == 1
    assert run("gated", "--execution-date", "2019-01-12T05:00") == 0
    assert count_stored_songplays(spark, tmp_path) == 6


@pytest.mark.parametrize(
    "job", [["warehouse"], ["gated", "--execution-date", "2019-01-12"]]
)
def test_type_mismatches_fail_strict_run_and_are_otherwise_quarantined(
    spark, run, tmp_path, job
):
    # Synthetic record with invalid field types.
    write_file(tmp_path / "log_data/bad.json", {"ts": "yesterday", "length": {"a": 1}})
    staging_dir = tmp_path / "output/staging_events"
    assert run(*job, "--strict") == 1
    assert not list(staging_dir.rglob("*.parquet"))
    assert run(*job) == 0
    assert spark.read.parquet(f"{staging_dir}/rows=rejected").count() == 1


def test_custom_check_fails_quality_gate_on_delimited_input(spark, tmp_path):
    def format_lines(records, keys, delimiter):
        rows = ([record.get(key) for key in keys] for record in records)
        return (
            delimiter.join("" if x is None else str(x) for x in row) for row in rows
        )

    def count_rows(table_name):
        return gated_database(spark, f"{tmp_path}/output")[table_name].read().count()

    write_file(tmp_path / "log.csv", "header", *format_lines(EVENTS, LOG_KEYS, ","))
    write_file(tmp_path / "songs.txt", *format_lines(SONGS, STAGING_SONGS.columns, "|"))
    sql_entry = 'sql = "SELECT count(*) FROM songplays WHERE songid IS NULL"'
    write_file(
        tmp_path / "checks.toml",
        "[matched]",
        sql_entry,
        'comparison = "eq"',
        "value = 0",
    )
    args = ["gated", *output(tmp_path), "--execution-date", "2019-01-12"]
    args += ["--log", f"{tmp_path}/log", "--log-delimiter", ","]
    args += [
        "--songs",
        f"{tmp_path}/songs",
        "--song-delimiter",
        "|",
        "--song-header-lines",
        "0",
    ]

    assert main([*args, "--checks", f"{tmp_path}/checks.toml"]) == 1
    assert (count_rows("songplays"), count_rows("users")) == (6, 0)
    assert (
        main(
            [
                *args,
                "--checks",
                str(Path(JSON_PATHS_FILE).with_name("checks.example.toml")),
            ]
        )
        == 0
    )
    user_count = count_rows("users")
    song_count = count_rows("songs")
    assert main([*args, "--run-id", "again", "--replace-dimensions", "songs"]) == 0
    assert user_count and (count_rows("users"), count_rows("songs")) == (
        2 * user_count,
        song_count,
    )
    table_args = [*output(tmp_path), "--variant", "gated"]
    assert main(["check-tables", *table_args, f"{tmp_path}/checks.toml"]) == 1


def test_backfill(spark, run, tmp_path):
    date_range_args = ["--start", "2018-12-01", "--end", "2018-12-31"]
    assert run("backfill", *date_range_args, log="log_data/{execution_date:%Y/%m}") == 0
    assert count_stored_songplays(spark, tmp_path) == 1


def test_incremental(spark, run, tmp_path):
    assert run("incremental", "--checkpoint", f"{tmp_path}/progress") == 0
    assert count_stored_songplays(spark, tmp_path) == 6


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("hourly_plays", 4),
        ("trending_artists", 8),
        ("unique_events", 6),
        ("current_users", 4),
        ("session_changes", 3),
        ("errors_after_plays", 2),
        ("file_checks", 3),
    ],
)
def test_streams_read_raw_log(spark, tmp_path, name, rows):
    write_inputs(tmp_path)
    error_event = {**EVENTS[0], "page": "Error", "userId": 8}
    write_file(
        tmp_path / "log_data/more.json", "a made-up line that is no JSON", error_event
    )
    args = ["--log", f"{tmp_path}/log_data", "--log-json-paths", JSON_PATHS_FILE]
    assert (
        main(
            ["stream", name, *args, *output(tmp_path), "--checkpoint", f"{tmp_path}/p"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/output/{name}").count() == rows


def test_lake(spark, run, tmp_path, capsys):
    write_file(
        tmp_path / "lake.toml",
        "[local]",
        f"songs = '{tmp_path}/song_data/*/*/*/*.json'",
        f"logs = '{tmp_path}/log_data/*/*/*.json'",
        f"output = '{tmp_path}/lake'",
        "multi_line_songs = true",
        "song_partitions = ['year']",
    )
    assert main(["lake", "local", "--config", f"{tmp_path}/lake.toml"]) == 0
    assert "{'hour': 2, 'gender': 'F', 'count': 24}" in capsys.readouterr().out
    assert list(tmp_path.glob("lake/songs_table.parquet/year=2001/*.parquet"))

    users_path = tmp_path / "lake/users_table.parquet"
    spark.range(1, 2).toDF("user_id").write.parquet(f"{tmp_path}/closed")
    assert main(["erase", "--output", f"{tmp_path}/lake", f"{tmp_path}/closed"]) == 0
    assert main(["compact", str(users_path), "--rows-per-file", "100"]) == 0
    assert [row.user_id for row in spark.read.parquet(str(users_path)).collect()] == [
        "2"
    ]


def test_check(spark, sample_dir):
    assert main(["check", "arrival", "--data-dir", sample_dir]) == 0
    assert main(["check", "draft", "--data-dir", sample_dir]) == 1


def test_query(spark, sample_dir, tmp_path):
    path = f"{tmp_path}/profile"
    assert (
        main(
            ["query", "log_column_profile", "--data-dir", sample_dir, "--save-as", path]
        )
        == 0
    )
    assert spark.read.parquet(path).count() == 19
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data-dir", sample_dir])
