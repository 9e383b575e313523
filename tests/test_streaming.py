"""Tests for streaming jobs, covering late-arriving files, restarts and micro-batch replay."""

import json
import re
from datetime import datetime, timedelta

import pytest

from starloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from starloom.jobs.gated import gated_database
from starloom.operators import joins
from starloom.plans.gated import SONGPLAYS
from starloom.session import scoped_settings
from starloom.sources.datasets import EVENT_DDL, LINE_DDL
from starloom.sources.staging import JsonSource, stage
from starloom.storage.scratch import materialize
from starloom.storage.table import Table, create_scratch_table
from starloom.streaming import events, listeners, totals, trending
from starloom.streaming.arrivals import read_file_stream
from starloom.streaming.jobs import rejected_lines, start_log_stream, stream_table
from starloom.streaming.runner import HOURLY, StreamRun
from starloom.streaming.songplays import (
    create_incremental_database,
    start_incremental_songplays,
)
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
    write_inputs,
)


def at(epoch_ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


class CrashingRun(StreamRun):
    """Stream run that fails after writing a batch but before checkpointing it, forcing a replay."""

    def start(self, stream_df, batch_handler, mode="append"):
        def write_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream_df, write_then_crash, mode)


def run_with_crash_and_restart(start_query, checkpoint):
    with pytest.raises(Exception, match="power cut"):
        start_query(CrashingRun(checkpoint)).awaitTermination()
    start_query(StreamRun(checkpoint)).awaitTermination()


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a helper that streams each batch with a crash and restart and returns the first table."""

    def run_batches(start_stream, specs, *batches, ddl=EVENT_DDL):
        tables = [create_scratch_table(spark, spec) for spec in specs]

        def start_query(run):
            return start_stream(
                read_file_stream(spark, f"{tmp_path}/in", ddl, "json"), *tables, run
            )

        for i, rows in enumerate(batches):
            write_file(tmp_path / f"in/{i}.json", *rows)
            run_with_crash_and_restart(start_query, f"{tmp_path}/progress")
        return tables[0]

    return run_batches


def test_each_log_file_is_loaded_into_fact_table_exactly_once(spark, tmp_path):
    write_inputs(tmp_path)
    log_source = JsonSource(f"{tmp_path}/log_data", JSON_PATHS_FILE)
    song_source = JsonSource(f"{tmp_path}/song_data", one_per_file=True)
    database = create_incremental_database(spark, f"{tmp_path}/out")
    checkpoint = f"{tmp_path}/progress"
    fact_table = database["songplays"]

    def start_query(run):
        return start_incremental_songplays(
            database, log_source, song_source, run, files_per_batch=1
        )

    run_with_crash_and_restart(start_query, checkpoint)
    assert (fact_table.read().count(), len(fact_table.loads())) == (6, 2)

    # A synthetic malformed line and an anonymous play: the batch succeeds but adds no fact rows.
    write_file(
        tmp_path / "log_data/2019/01/nothing.json", '{"page": "Next', ANONYMOUS_PLAY
    )
    write_file(tmp_path / "log_data/2019/01/more.json", EVENTS[2])
    for _ in range(2):
        start_query(StreamRun(checkpoint)).awaitTermination()
        assert (fact_table.read().count(), len(fact_table.loads())) == (7, 4)
    assert (
        database["staging_events"].rejects().count(),
        fact_table.rejects().count(),
    ) == (1, 2)

    hourly_query = start_query(StreamRun(checkpoint, HOURLY))
    assert not hourly_query.awaitTermination(1)
    hourly_query.stop()


def test_large_catalog_is_rechecked_for_skew_only_after_restaging(
    spark, tmp_path, monkeypatch
):
    for i in range(3):
        write_file(tmp_path / f"in/{i}.json", EVENTS[2])
    write_file(tmp_path / "old/song.json", SONGS[3])
    write_file(tmp_path / "new/song.json", {**SONGS[3], "song_id": "S4"})
    database = create_incremental_database(spark, f"{tmp_path}/out")
    sampled_columns = []
    monkeypatch.setattr(joins, "is_broadcast_sized", lambda df: False)
    monkeypatch.setattr(
        joins, "_is_hot", lambda df, keys: sampled_columns.append(df.columns)
    )

    class RestagingRun(StreamRun):
        def start(self, stream_df, batch_handler, mode="append"):
            def restage_before_last_batch(batch_df, batch_id):
                if batch_id == 2:
                    stage(database["staging_songs"], JsonSource(f"{tmp_path}/new"))
                batch_handler(batch_df, batch_id)

            return super().start(stream_df, restage_before_last_batch, mode)

    log_source = JsonSource(f"{tmp_path}/in", JSON_PATHS_FILE)
    song_source = JsonSource(f"{tmp_path}/old")
    run = RestagingRun(f"{tmp_path}/progress")
    start_incremental_songplays(
        database, log_source, song_source, run, files_per_batch=1
    ).awaitTermination()
    assert_same_rows(
        database["songplays"].read().select("songid"), [("S3",), ("S3",), ("S4",)]
    )
    assert sum("song_id" in columns for columns in sampled_columns) == 2


def test_late_events_are_aggregated_by_event_time_hour(stream):
    table = stream(
        totals.start_hourly_plays,
        [totals.HOURLY_PLAYS],
        [make_play(ts=1), make_play(ts=400 * DAY_MS, level="paid"), make_play(ts=None)],
        [make_play(ts=HOUR_MS - 1, page="Home", status=400), make_play(ts=1)],
    )
    assert_same_rows(
        table.read(), [(at(0), None, 3, 2, 1), (at(400 * DAY_MS), "paid", 1, 1, 0)]
    )


def test_unranked_artist_can_enter_top_n_in_later_batch(stream):
    first_batch = [make_play(ts=DAY_MS, artist=artist) for artist in "aabbccddeez"]
    specs = [trending.TRENDING_ARTISTS, trending.SLOT_PLAYS]
    second_batch = [
        first_batch[-1],
        first_batch[-1],
        make_play(ts=None, artist="e"),
        make_play(ts=DAY_MS),
    ]
    table = stream(trending.start_trending_artists, specs, first_batch, second_batch)
    top_artists = [(1, "z", 3), (2, "a", 2), (3, "b", 2), (4, "c", 2), (5, "d", 2)]
    windows = [at(hours * HOUR_MS) for hours in (6, 12, 18, 24)]
    assert_same_rows(
        table.read(), [(start, *row) for start in windows for row in top_artists]
    )


def test_later_lines_can_flip_file_validation_result(stream):
    # A synthetic line, also sent with its last character removed to make it malformed.
    valid_line = json.dumps(EVENTS[0])
    table = stream(
        totals.start_file_checks,
        [totals.FILE_CHECKS],
        [
            {"file_path": "a", "line_text": valid_line},
            {"file_path": "b", "line_text": " "},
        ],
        [
            {"file_path": "a", "line_text": valid_line[:-1]},
            {"file_path": "b", "line_text": valid_line},
        ],
        ddl=LINE_DDL,
    )
    assert_same_rows(
        table.read(), [("a", 2, 1, 1, 0, 0, False), ("b", 2, 0, 1, 0, 0, True)]
    )


def test_deduplicates_events_regardless_of_lateness(stream):
    table = stream(
        events.start_unique_events,
        [events.UNIQUE_EVENTS],
        [
            make_play(ts=1),
            make_play(ts=1),
            make_play(ts=None),
            make_play(ts=900 * DAY_MS),
        ],
        [make_play(ts=1), make_play(ts=1, song="")],
        [make_play(ts=None)],
    )
    expected = [(1, None), (1, ""), (None, None), (900 * DAY_MS, None)]
    assert_same_rows(table.read().select("ts", "song"), expected)


def test_joins_errors_to_plays_regardless_of_arrival_order(stream):
    max_gap_ms = 5 * MINUTE_MS
    table = stream(
        events.start_errors_after_plays,
        [events.ERRORS_AFTER_PLAYS, events.PLAYS_AND_ERRORS],
        [
            make_play(ts=max_gap_ms, page="Error"),
            make_play(ts=max_gap_ms + 1, page="Error"),
            make_play(ts=max_gap_ms + 1),
        ],
        [make_play(ts=0), make_play(ts=0), make_play(ts=0, sessionid=2)],
        [make_play(ts=2 * max_gap_ms + 1, page="Error")],
    )
    pairs = [
        (max_gap_ms + 1, max_gap_ms + 1),
        (0, max_gap_ms),
        (0, max_gap_ms),
        (max_gap_ms + 1, 2 * max_gap_ms + 1),
    ]
    expected = [(at(play_ts), at(error_ts)) for play_ts, error_ts in pairs]
    assert_same_rows(table.read().select("play_time", "error_time"), expected)


def test_older_event_does_not_overwrite_latest_user_record(stream):
    table = stream(
        listeners.start_current_users,
        [listeners.CURRENT_USERS],
        [make_play(ts=5, level="paid"), make_play(userid="2", ts=5, level="free")],
        [
            make_play(ts=1, level="free", firstname="Old"),
            make_play(userid="02", ts=5, level="paid"),
        ],
    )
    user_attrs = (None, None, None, "paid")
    assert_same_rows(
        table.read(), [(1, *user_attrs, at(1), at(5)), (2, *user_attrs, at(5), at(5))]
    )


def test_late_play_merges_two_sessions(stream):
    gap_ms = 30 * MINUTE_MS
    changes_table = stream(
        listeners.start_listening_sessions,
        [listeners.SESSION_CHANGES],
        [
            make_play(ts=0),
            make_play(ts=2 * gap_ms),
            make_play(ts=3 * gap_ms + 1),
            make_play(userid="2", ts=gap_ms),
        ],
        [make_play(userid="")],
        [make_play(ts=gap_ms), make_play(ts=gap_ms)],
    )
    unmerged = [
        (1, at(3 * gap_ms + 1), at(3 * gap_ms + 1), 1),
        (2, at(gap_ms), at(gap_ms), 1),
    ]
    assert_same_rows(
        listeners.get_listening_sessions(changes_table),
        [(1, at(0), at(2 * gap_ms), 4), *unmerged],
    )


def test_every_raw_line_is_loaded_or_quarantined(spark, tmp_path):
    # The last three lines are synthetic invalid records.
    lines = [
        EVENTS[0],
        {**EVENTS[0], "userId": 8},
        {**EVENTS[0], "ts": "yesterday"},
        '{"ts',
        " ",
    ]
    write_file(tmp_path / "in/a.json", *lines)
    log_source = JsonSource(f"{tmp_path}/in", JSON_PATHS_FILE)
    output = f"{tmp_path}/out"
    for _ in range(2):
        start_log_stream(
            spark, "unique_events", log_source, output, StreamRun(f"{tmp_path}/p")
        ).wait()
    events_table, rejects_table = (
        get_table(spark, "unique_events", output)
        for get_table in (stream_table, rejected_lines)
    )
    assert_same_rows(events_table.read().select("userid"), [("1",), ("8",)])
    expected_reasons = [("wrong_type", "ts"), ("malformed", None), ("blank", None)]
    assert_same_rows(rejects_table.read().select("reason", "field"), expected_reasons)


def test_state_store_partition_count_matches_shuffle_partitions(
    spark, stream, tmp_path
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        stream(totals.start_hourly_plays, [totals.HOURLY_PLAYS], [make_play()])
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == num_partitions


def test_deduplication_reads_only_affected_day_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), events.UNIQUE_EVENTS)
    history = [make_play(ts=day * DAY_MS) for day in range(20)]
    events.append_new_events(
        table, make_log_df(spark, [*history, make_play(ts=None)]), 0
    )
    # Corrupt the other day partitions so that any attempt to read them fails.
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if re.search(r"=day(?!7\.)", str(file))
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")
    batch = [history[7], make_play(ts=7 * DAY_MS + 1), make_play(ts=None)]
    events.append_new_events(table, make_log_df(spark, batch), 1)
    new_loads = [load for load in table.loads() if load.endswith("1")]
    assert_same_rows(table.read_with_loads(new_loads).select("ts"), [(7 * DAY_MS + 1,)])
    assert [file.read_bytes() for file in other_files] == [b"unreadable"] * 19


def test_trending_reads_only_affected_and_adjacent_day_partitions(spark, tmp_path):
    top_artists = create_scratch_table(spark, trending.TRENDING_ARTISTS)
    play_counts = Table(spark, str(tmp_path), trending.SLOT_PLAYS)
    history = [
        make_play(ts=hour * HOUR_MS, artist="a") for hour in range(0, 20 * 24, 6)
    ]
    trending.update_top_artists(
        top_artists, play_counts, 5, make_log_df(spark, history), 0
    )
    expected = dict(top_artists.read().select("window_start", "plays").collect())
    # Corrupt the other day partitions so that any attempt to read them fails.
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if re.search(r"=day(?![678]\.)", str(file))
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")
    noon_ms = 7 * DAY_MS + 12 * HOUR_MS
    trending.update_top_artists(
        top_artists,
        play_counts,
        5,
        make_log_df(spark, [make_play(ts=noon_ms, artist="a")]),
        1,
    )
    expected |= {at(noon_ms - hours * HOUR_MS): 5 for hours in (0, 6, 12, 18)}
    assert_same_rows(
        top_artists.read().select("window_start", "plays"), list(expected.items())
    )
    assert [file.read_bytes() for file in other_files] == [b"unreadable"] * 17


def test_user_upsert_rewrites_only_affected_buckets(spark):
    table = create_scratch_table(spark, listeners.CURRENT_USERS)
    initial_plays = [make_play(userid=str(user_id)) for user_id in range(100)]
    listeners.upsert_current_users(table, 8, make_log_df(spark, initial_plays), 0)
    files_before = set(table.read().inputFiles())
    listeners.upsert_current_users(
        table, 8, make_log_df(spark, [make_play(ts=5, level="paid")]), 1
    )
    assert (
        len(files_before - set(table.read().inputFiles())),
        table.read().count(),
    ) == (1, 100)


def test_failed_quality_check_stops_stream(spark, tmp_path):
    write_file(tmp_path / "in/a.json", ANONYMOUS_PLAY)
    database = gated_database(spark, f"{tmp_path}/out", [SONGPLAYS.accepting_nulls()])
    log_source = JsonSource(f"{tmp_path}/in", JSON_PATHS_FILE)
    run = StreamRun(f"{tmp_path}/progress")
    with pytest.raises(Exception, match="Check null_userid failed"):
        start_incremental_songplays(database, log_source, None, run).awaitTermination()


def test_append_new_events_shuffles_once(spark, monkeypatch):
    table = create_scratch_table(spark, events.UNIQUE_EVENTS)
    plans = []
    events.append_new_events(
        table, make_log_df(spark, [make_play(ts=1), make_play(ts=2)]), 0
    )
    original_replace_loads = Table.replace_loads

    def replace_loads_spy(self, df, loads):
        plans.append(get_executed_plan(df))
        original_replace_loads(self, df, loads)

    monkeypatch.setattr(Table, "replace_loads", replace_loads_spy)
    events.append_new_events(
        table,
        make_log_df(spark, [make_play(ts=2), make_play(ts=3), make_play(ts=3)]),
        1,
    )
    assert_same_rows(table.read().select("ts"), [(1,), (2,), (3,)])
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_heavily_duplicated_events_are_stored_once(spark):
    table = create_scratch_table(spark, events.UNIQUE_EVENTS)
    old_event = make_play(ts=None, length=0.0)
    new_event = make_play(ts=None, length=float("nan"))
    events.append_new_events(table, make_log_df(spark, [old_event]), 0)
    duplicates_df = (
        make_log_df(spark, [{**old_event, "length": -0.0}, new_event])
        .crossJoin(spark.range(5000))
        .drop("id")
    )
    events.append_new_events(
        table, duplicates_df.union(make_log_df(spark, [make_play(ts=None)])), 1
    )
    assert_same_rows(
        table.read().selectExpr("string(length)"), [("0.0",), ("NaN",), (None,)]
    )


@pytest.mark.parametrize(
    "name", ["session_changes", "errors_after_plays", "trending_artists"]
)
def test_stream_reads_each_raw_line_once(spark, tmp_path, name):
    # The last line is a synthetic invalid record.
    lines = [EVENTS[0], {**EVENTS[0], "page": "Error"}, {**EVENTS[0], "auth": True}]
    write_file(tmp_path / "in/a.json", *lines)
    log_source = JsonSource(f"{tmp_path}/in", JSON_PATHS_FILE)
    output = f"{tmp_path}/out"
    job = start_log_stream(spark, name, log_source, output, StreamRun(f"{tmp_path}/p"))
    job.wait()
    progress_reports = [
        progress for query in job.queries for progress in query.recentProgress
    ]
    assert sum(progress.numInputRows for progress in progress_reports) == len(lines)
    output_df, rejects_df = (
        get_table(spark, name, output).read()
        for get_table in (stream_table, rejected_lines)
    )
    assert output_df.count() == (4 if name == "trending_artists" else 1)
    assert_same_rows(rejects_df.select("reason", "field"), [("wrong_type", "auth")])


def test_only_top_n_updated_totals_are_merged_into_top_artists(spark, monkeypatch):
    top_artists = create_scratch_table(spark, trending.TRENDING_ARTISTS)
    play_counts = create_scratch_table(spark, trending.SLOT_PLAYS)
    update_counts = []

    def count_updates(table, updates_df, keys):
        update_counts.append(updates_df.count())
        return totals.newest_totals(table, updates_df, keys)

    monkeypatch.setattr(trending, "newest_totals", count_updates)
    for batch_id, artists in enumerate(["aaaaabbcdefg", "bcccdddefg"]):
        batch_df = make_log_df(spark, [make_play(artist=artist) for artist in artists])
        trending.update_top_artists(top_artists, play_counts, 2, batch_df, batch_id)
    assert update_counts == [4 * 2, 4 * 2]
    assert_same_rows(
        top_artists.read().drop("window_start"), [(1, "a", 5), (2, "c", 4)] * 4
    )


def test_historical_plays_are_joined_only_for_sessions_with_new_errors(
    spark, monkeypatch
):
    pairs_table = create_scratch_table(spark, events.ERRORS_AFTER_PLAYS)
    history_table = create_scratch_table(spark, events.PLAYS_AND_ERRORS)
    join_input_counts = []

    def count_plays(plays_df, *args):
        join_input_counts.append(plays_df.count())
        return joins.interval_join(plays_df, *args)

    monkeypatch.setattr(events, "interval_join", count_plays)
    history = [make_play(sessionid=session_id) for session_id in range(50)]
    for batch_id, rows in enumerate(
        [history, [make_play(sessionid=7, ts=1, page="Error")]]
    ):
        events.append_new_pairs(
            pairs_table,
            history_table,
            make_log_df(spark, rows).select(*history_table.spec.columns),
            batch_id,
        )
    assert join_input_counts == [50, 1]
    assert_same_rows(pairs_table.read().select("sessionid"), [(7,)])


@pytest.fixture
def link_plans(spark, monkeypatch):
    """Capture each batch's executed join plan, asserting the join uses the tables' SparkSession."""
    plans = []

    def interval_join_spy(plays_df, errors_df, *args):
        assert plays_df.sparkSession is errors_df.sparkSession is spark
        joined_df = joins.interval_join(plays_df, errors_df, *args)
        plans.append(get_executed_plan(joined_df))
        return joined_df

    monkeypatch.setattr(events, "interval_join", interval_join_spy)
    return plans


@pytest.mark.parametrize(
    ("errors", "join"), [(450, "BroadcastHashJoin"), (5000, "ShuffledHashJoin")]
)
def test_join_avoids_shuffling_plays_at_low_and_high_error_volume(
    spark, link_plans, errors, join
):
    pairs_table = create_scratch_table(spark, events.ERRORS_AFTER_PLAYS)
    history_table = create_scratch_table(spark, events.PLAYS_AND_ERRORS)
    plays_df = spark.range(20_000).selectExpr(
        "id", "id", "'NextSong'", "'Ann'", "'Alpha'", "200L"
    )
    errors_df = spark.range(errors).selectExpr(
        "7L", "8L", "'Error'", "NULL", "NULL", "404L"
    )
    batch_df = materialize(
        plays_df.union(errors_df).toDF(*history_table.spec.columns).coalesce(1)
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        events.append_new_pairs(pairs_table, history_table, batch_df, 0)
    assert join in link_plans[0] and "Exchange hashpartitioning" not in link_plans[0]
    assert_same_rows(
        pairs_table.read(), [(7, at(7), at(8), "Ann", "Alpha", 404)] * errors
    )


def test_join_handles_edge_cases_and_duplicates_without_broadcast(
    spark, stream, link_plans
):
    max_gap_ms = 5 * MINUTE_MS
    error = make_play(ts=max_gap_ms - 1, page="Error")
    play = make_play(ts=-1, song="")
    null_key_events = [
        {**row, key: None} for row in (error, play) for key in ("sessionid", "ts")
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table = stream(
            events.start_errors_after_plays,
            [events.ERRORS_AFTER_PLAYS, events.PLAYS_AND_ERRORS],
            null_key_events,
            [play, error, make_play(ts=-2)],
            [play, error, *null_key_events],
        )
    assert_same_rows(
        table.read(), [(1, at(-1), at(max_gap_ms - 1), None, "", None)] * 4
    )
    assert not any("Exchange hashpartitioning" in plan for plan in link_plans)
