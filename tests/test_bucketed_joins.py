"""Tests that joins with a catalog too large to broadcast use bucketing to avoid a shuffle."""

from datetime import datetime

import pytest

from starloom.jobs import lake
from starloom.jobs.gated import GatedRun, gated_database
from starloom.jobs.retry import FAST_RETRY_POLICY
from starloom.jobs.warehouse import run_warehouse_etl
from starloom.operators import joins
from starloom.operators.literals import create_literal_df
from starloom.session import scoped_settings
from starloom.sources.staging import JsonSource
from starloom.storage.scratch import ScratchDirectory
from starloom.streaming.runner import StreamRun
from starloom.streaming.songplays import (
    create_incremental_database,
    start_incremental_songplays,
)
from tests.compare import assert_same_rows
from tests.samples import JSON_PATHS_FILE, get_executed_plan, write_inputs


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def inputs(tmp_path):
    write_inputs(tmp_path)
    return JsonSource(f"{tmp_path}/log_data", JSON_PATHS_FILE), JsonSource(
        f"{tmp_path}/song_data"
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record whether each salted join's physical plan contains a shuffle or sort."""
    shuffle_flags = []
    original_join = joins._join_salted

    def join_spy(*args):
        joined_df = original_join(*args)
        plan = get_executed_plan(joined_df)
        shuffle_flags.append("Exchange" in plan or "Sort" in plan)
        return joined_df

    monkeypatch.setattr(joins, "_join_salted", join_spy)
    return shuffle_flags


@pytest.mark.parametrize(
    ("how", "most_buckets"), [("inner", 4096), ("left", 4096), ("left", 0)]
)
def test_bucketing_preserves_join_results(
    spark, tmp_path, monkeypatch, shuffled, how, most_buckets
):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MOST_BUCKETS", most_buckets)

    def make_join_input(value_col, key_counts):
        rows = [(key, n % 7) for key, count in key_counts.items() for n in range(count)]
        return create_literal_df(spark, rows, f"k string, {value_col} int")

    left = make_join_input(
        "l", {"both": 30, "": 60, None: 20, "right": 2, "lone": 9, "cold": 1}
    )
    right = make_join_input(
        "r", {"both": 20, "": 1, None: 20, "right": 60, "unused": 9, "cold": 1}
    )
    initial_state = spark.conf.getAll, spark.sql("SHOW TABLES IN default").collect()
    with ScratchDirectory(spark, f"{tmp_path}/odd [name]") as scratch:
        joined_df = joins.salted_join(left, right, ["k"], how, True, scratch)
        assert_same_rows(joined_df, left.join(right, "k", how))
    assert shuffled == [not most_buckets]
    assert (
        spark.conf.getAll,
        spark.sql("SHOW TABLES IN default").collect(),
    ) == initial_state
    assert not list(tmp_path.glob("*/*"))


def test_warehouse_job_joins_events_without_shuffle(spark, tmp_path, inputs, shuffled):
    fact_df = run_warehouse_etl(spark, *inputs, f"{tmp_path}/out")["songplays"].read()
    assert_same_rows(
        fact_df.select("session_id", "song_id"), [(7, "S1"), (8, "S3"), (11, None)]
    )
    assert shuffled == [False]


def test_stream_joins_each_micro_batch_without_shuffle(
    spark, tmp_path, inputs, shuffled
):
    database = create_incremental_database(spark, f"{tmp_path}/out")
    run = StreamRun(f"{tmp_path}/run")
    start_incremental_songplays(
        database, *inputs, run, files_per_batch=1
    ).awaitTermination()
    fact_df = database["songplays"].read().select("sessionid", "songid")
    assert_same_rows(fact_df, [*[(7, "S1")] * 4, (8, "S3"), (9, None)])
    assert shuffled == [False, False]


def test_gated_job_joins_plays_without_shuffle(spark, tmp_path, inputs, shuffled):
    database = gated_database(spark, f"{tmp_path}/out")
    run = GatedRun(database, *inputs, datetime(2019, 1, 1), retry=FAST_RETRY_POLICY)
    run.stage()
    run.load_fact()
    fact_df = database["songplays"].read().select("sessionid", "songid")
    assert_same_rows(fact_df, [*[(7, "S1")] * 4, (8, "S3"), (9, None)])
    assert shuffled == [False]


def test_lake_job_joins_plays_without_shuffle(spark, tmp_path, inputs, shuffled):
    data_lake, (log, songs) = lake.open_lake(spark, f"{tmp_path}/out"), inputs
    lake.run_log_job(
        data_lake, f"{log.prefix}/*/*/*.json", f"{songs.prefix}/*/*/*/*.json"
    )
    fact_df = data_lake.read("songplays").select("session_id", "artist_id")
    assert_same_rows(fact_df, [*[(7, "A1")] * 6, (8, "A2")])
    assert shuffled == [False]
