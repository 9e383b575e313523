"""End-to-end tests for the batch jobs, using manually verified sample data."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from starloom.errors import LoadRejected
from starloom.jobs import retry
from starloom.jobs.backfill import backfill_songplays
from starloom.jobs.gated import (
    GatedRun,
    GateFailed,
    catch_up,
    gated_database,
    load_fact_from_raw_files,
    run_gated_etl,
)
from starloom.jobs.lake import (
    LakeEnvironment,
    open_lake,
    run_lake_etl,
    run_log_job,
    run_song_job,
)
from starloom.jobs.loads import load_from_sql
from starloom.jobs.queries import gated_etl_failed_gate
from starloom.jobs.warehouse import run_warehouse_etl
from starloom.plans import gated
from starloom.quality.checks import CheckFailed
from starloom.reports import star
from starloom.sources.staging import JsonSource
from tests.awkward import write_datasets
from tests.compare import assert_same_rows
from tests.samples import (
    EVENTS,
    JSON_PATHS_FILE,
    SONGS,
    ANONYMOUS_PLAY,
    make_play,
    write_file,
    write_inputs,
)

STAR_SCHEMA_TABLES = ("songplays", "users", "songs", "artists", "time")
NOVEMBER = datetime(2018, 11, 12)
DECEMBER = datetime(2018, 12, 31)


@pytest.fixture
def root(tmp_path):
    write_inputs(tmp_path)
    return tmp_path


@pytest.fixture
def log(root):
    return JsonSource(f"{root}/log_data", JSON_PATHS_FILE)


@pytest.fixture
def monthly_log(root):
    return JsonSource(f"{root}/log_data/{{execution_date:%Y/%m}}", JSON_PATHS_FILE)


@pytest.fixture
def songs(root):
    return JsonSource(f"{root}/song_data", one_per_file=True)


@pytest.fixture
def output(root):
    return f"{root}/output"


def get_row_counts(database):
    return [database[name].read().count() for name in STAR_SCHEMA_TABLES]


def test_warehouse_job_builds_star_schema_and_appends_on_rerun(
    spark, log, songs, output
):
    database = run_warehouse_etl(spark, log, songs, output)
    assert get_row_counts(database) == [3, 4, 3, 3, 5]
    fact_df, users_df, time_df = (
        database[name].read() for name in ("songplays", "users", "time")
    )
    report = star.plays_by_weekday_hour_gender(fact_df, users_df, time_df).collect()
    assert report == [(0, 2, "F", 2), (1, 0, "F", 2), (1, 5, "M", 1)]
    assert {row.location for row in fact_df.collect()} == {"Oslo", None, "Rome"}

    first_run_rows = fact_df.collect()
    database = run_warehouse_etl(spark, log, songs, output)
    assert get_row_counts(database) == [6, 8, 6, 6, 10]
    assert database["staging_events"].read().count() == 2 * len(EVENTS)
    assert_same_rows(
        database["songplays"].read().filter("songplay_id < 3"), first_run_rows
    )
    assert_same_rows(
        database.sql("SELECT songplay_id FROM songplays"), list(zip(range(6)))
    )


def test_warehouse_job_quarantines_anonymous_play_unless_strict(
    spark, root, log, songs, output
):
    write_file(root / "log_data/visitor.json", ANONYMOUS_PLAY)
    database = run_warehouse_etl(spark, log, songs, output)
    assert [row.field for row in database["songplays"].rejects().collect()] == [
        "user_id"
    ]
    with pytest.raises(LoadRejected, match="songplays"):
        run_warehouse_etl(spark, log, songs, output, strict=True)
    assert get_row_counts(database) == [3, 4, 3, 3, 5]


def test_lake_etl_creates_partitioned_tables_views_and_reports(spark, root, output):
    env = LakeEnvironment(
        f"{root}/song_data/*/*/*/*.json", f"{root}/log_data/*/*/*.json", output
    )
    run = run_lake_etl(spark, {"local": env}, "LOCAL")
    assert [spark.table(name).count() for name in STAR_SCHEMA_TABLES] == [7, 3, 5, 4, 4]
    assert run.reports["plays_by_hour_gender"] == [(0, "F", 2), (2, "F", 24)]
    assert_same_rows(run.reports["plays_by_device"], [(False, 1), (True, 6)])
    assert run.lake.read("songplays").select("songplay_id").distinct().count() == 7
    assert (root / "output/songs_table.parquet/year=2001/artist_id=A1").is_dir()
    assert (root / "output/time_table.parquet/year=2018/month=11").is_dir()
    with pytest.raises(ValueError, match="Unknown environment 'cloud'"):
        run_lake_etl(spark, {"local": env}, "cloud")


def test_lake_jobs_overwrite_previous_output(spark, root, output):
    lake = open_lake(spark, output)
    for pattern, month in (("*", "*"), ("T3.json", "12")):
        run_song_job(lake, f"{root}/song_data/*/*/*/{pattern}")
        run_log_job(
            lake,
            f"{root}/log_data/*/{month}/*.json",
            f"{root}/song_data/*/*/*/{pattern}",
        )
    assert [lake.read(name).count() for name in STAR_SCHEMA_TABLES] == [1] * 5
    assert not (root / "output/songplays_table.parquet/year=2018/month=11").exists()


def test_gated_job_keeps_all_plays_and_maps_columns_by_position(
    spark, log, songs, output
):
    database = run_gated_etl(spark, log, songs, output, DECEMBER)
    assert get_row_counts(database) == [6, 3, 3, 3, 6]
    fact_df = database["songplays"].read()
    assert_same_rows(
        fact_df.groupBy("songid").count(), [("S1", 4), ("S3", 1), (None, 1)]
    )
    assert fact_df.filter("playid = '3f5db8d5fb51ac894dc6b3d36df6a28f'").count() == 4
    assert_same_rows(star.plays_by_device(fact_df), [(False, 1), (True, 4), (None, 1)])
    users_df = database["users"].read()
    time_df = database["time"].read()
    assert (
        star.count_star_join(fact_df, users_df, time_df, [], [], "userid").first()[0]
        == 47
    )
    assert [row.field for row in database["songs"].rejects().collect()] == ["songid"]


@pytest.mark.parametrize(
    ("append", "expected"), [(True, [12, 6, 6, 6, 18]), (False, [12, 3, 3, 3, 12])]
)
def test_new_gated_run_overwrites_staging_and_appends_facts(
    spark, log, songs, output, append, expected
):
    for run_id in (None, "again"):
        options = {"run_id": run_id, "append_dimensions": append}
        database = run_gated_etl(spark, log, songs, output, DECEMBER, **options)
    assert get_row_counts(database) == expected
    assert database["staging_events"].read().count() == len(EVENTS)


def test_failed_quality_gate_keeps_facts_and_skips_dimensions(
    spark, root, log, songs, output
):
    write_file(root / "log_data/visitor.json", ANONYMOUS_PLAY)
    database = gated_database(spark, output, [gated.SONGPLAYS.accepting_nulls()])
    run = GatedRun(database, log, songs, DECEMBER)
    with pytest.raises(GateFailed, match="null_userid") as exc_info:
        run.execute()
    assert get_row_counts(database) == [8, 0, 0, 0, 0]
    statuses = [
        step.status for step in run.step_report(exc_info.value.results).collect()
    ]
    assert statuses == ["ok", "ok", "ok", "failed", "skipped"]


def test_step_report_includes_all_steps_when_catalog_is_empty(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, {"activity_log": [make_play()], "song_catalog": []}
    )
    assert [
        step.status for step in gated_etl_failed_gate(spark, data_dir).collect()
    ] == ["ok"] * 5


def test_gated_job_fails_on_empty_dimension(spark, root, log, output):
    songs_without_id = JsonSource(f"{root}/song_data/A/B/C/T4", one_per_file=True)
    with pytest.raises(CheckFailed, match="songs_has_rows"):
        run_gated_etl(spark, log, songs_without_id, output, DECEMBER)


def test_restarted_run_skips_completed_appends(spark, monthly_log, songs, output):
    assert get_row_counts(
        run_gated_etl(spark, monthly_log, songs, output, NOVEMBER)
    ) == [5, 2, 3, 3, 5]
    interrupted_run = GatedRun(
        gated_database(spark, output), monthly_log, songs, DECEMBER
    )
    interrupted_run.stage()
    interrupted_run.load_fact()
    fact_files = set(interrupted_run.database["songplays"].read().inputFiles())
    for _ in range(2):
        database = run_gated_etl(spark, monthly_log, songs, output, DECEMBER)
        assert get_row_counts(database) == [6, 3, 6, 6, 11]
    assert set(database["songplays"].read().inputFiles()) == fact_files


def test_catch_up_continues_after_failed_check(spark, root, monthly_log, songs, output):
    october = datetime(2018, 10, 1)
    write_file(root / "log_data/2018/10/no-plays.json", EVENTS[4])
    dates = [DECEMBER, october, NOVEMBER]
    assert catch_up(
        gated_database(spark, output), monthly_log, songs, dates
    ).collect() == [
        (october, "has_rows", 1, 0, 0),
        (NOVEMBER, None, 5, 5, 5),
        (DECEMBER, None, 1, 6, 11),
    ]


def test_run_retries_until_late_input_arrives(
    spark, root, monthly_log, songs, output, monkeypatch
):
    def write_late_input(seconds):
        write_file(root / "log_data/2019/01/late.json", EVENTS[2])

    monkeypatch.setattr(retry, "sleep", write_late_input)
    assert (
        get_row_counts(
            run_gated_etl(spark, monthly_log, songs, output, datetime(2019, 1, 1))
        )[0]
        == 1
    )


def test_default_policy_retries_three_times_at_five_minute_intervals(monkeypatch):
    delays, attempts = [], []
    monkeypatch.setattr(retry, "sleep", delays.append)

    def failing_step():
        attempts.append(1)
        raise OSError("unreachable")

    with pytest.raises(OSError):
        retry.RetryPolicy().run("step", failing_step)
    assert (len(attempts), delays) == (4, [timedelta(minutes=5).total_seconds()] * 3)


def test_raw_load_quarantines_records_with_invalid_values(
    spark, root, log, songs, output
):
    write_file(
        root / "log_data/odd.json",
        {**EVENTS[2], "status": "OK"},
        {**EVENTS[2], "ts": 2**62},
    )
    database = load_fact_from_raw_files(spark, log, songs, output, DECEMBER)
    assert database["songplays"].read().count() == 6
    assert [row.field for row in database["staging_events"].rejects().collect()] == [
        "status"
    ]
    assert [row.field for row in database["songplays"].rejects().collect()] == [
        "playid"
    ]


def test_backfill_overwrites_only_partitions_in_range(
    spark, root, monthly_log, songs, output
):
    late_november_play = {**EVENTS[3], "sessionId": 99}
    write_file(root / "log_data/2018/12/late.json", late_november_play)
    backfill_songplays(spark, monthly_log, songs, output, date(2018, 10, 1), DECEMBER)

    write_file(
        root / "song_data/new.json",
        {**SONGS[0], "song_id": "S9", "title": "Nope", "duration": 1},
    )
    write_file(root / "log_data/2018/11/unread.json", EVENTS[2])
    for _ in range(2):
        database = backfill_songplays(
            spark, monthly_log, songs, output, DECEMBER, date(2019, 1, 1)
        )
    fact_df = database["songplays"].read_with_loads().select("load", "songid")
    november_rows = [("2018/11", "S1")] * 4 + [("2018/11", None)]
    assert_same_rows(fact_df, [*november_rows, ("2018/12", "S3"), ("2018/12", "S9")])


def test_backfill_parses_unchanged_files_once_per_run_id(
    spark, root, monthly_log, songs, output
):
    def backfill(start, **options):
        return backfill_songplays(
            spark, monthly_log, songs, output, start, DECEMBER, **options
        )

    def get_files(table_name, *load_ids):
        return set(database[table_name].read_with_loads(load_ids or None).inputFiles())

    # The malformed JSON line is synthetic test data.
    records = [
        {**EVENTS[2], "song": None},
        {**EVENTS[2], "sessionId": None},
        EVENTS[2],
        "{",
        "",
    ]
    write_file(root / "log_data/2018/12/odd.json", *records)
    database = backfill(NOVEMBER, run_id="one")
    fact_rows = database["songplays"].read().collect()
    fact_files = get_files("songplays")
    staged_files = get_files("staging_events"), get_files("staging_songs")

    backfill(DECEMBER, run_id="one")
    assert (get_files("staging_events"), get_files("staging_songs")) == staged_files
    assert database["staging_events"].rejects().count() == 2
    assert get_files("songplays") != fact_files and len(fact_rows) == 8
    assert_same_rows(database["songplays"].read(), fact_rows)
    with pytest.raises(LoadRejected):
        backfill(DECEMBER, run_id="one", strict=True)

    write_file(root / "log_data/2018/11/late.json", EVENTS[2])
    assert backfill(NOVEMBER, run_id="one")["songplays"].read().count() == 9
    assert get_files("staging_events") & staged_files[0] == get_files(
        "staging_events", "2018/12"
    )
    backfill(DECEMBER, run_id="two")
    assert not get_files("staging_events") & staged_files[0]


def test_backfill_rejects_invalid_date_ranges_and_path_templates(
    spark, log, songs, output
):
    with pytest.raises(ValueError, match="several months the same files"):
        backfill_songplays(spark, log, songs, output, NOVEMBER, DECEMBER)
    daily_log = replace(log, prefix=log.prefix + "/{execution_date:%Y/%m/%Y-%m-%d}")
    with pytest.raises(ValueError, match="less than a month"):
        backfill_songplays(spark, daily_log, songs, output, NOVEMBER, DECEMBER)
    with pytest.raises(ValueError, match="after its end"):
        backfill_songplays(spark, log, songs, output, DECEMBER, NOVEMBER)


def test_load_from_sql_appends_to_or_overwrites_custom_table(spark, log, songs, output):
    database = gated_database(spark, output, [replace(gated.USERS, name="payers")])
    GatedRun(database, log, songs, DECEMBER).stage()
    query = "SELECT userid, lastname, page, gender, 1 FROM staging_events WHERE level = 'paid'"
    for _ in range(2):
        load_from_sql(database, "payers", query)
    assert database["payers"].read().count() == 4
    load_from_sql(database, "payers", "SELECT DISTINCT * FROM payers", append=False)
    expected = [(1, "1", "NextSong", "F", "1"), (3, "3", "Error", "M", "1")]
    assert_same_rows(database["payers"].read(), expected)
