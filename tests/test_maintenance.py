"""Tests for the correctness and idempotency of upserts, merges and late-arriving matches."""

import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS
from starloom.maintenance import catalog, plays, queries, users
from starloom.maintenance.upsert import upsert
from starloom.sources.datasets import (
    activity_log,
    prior_users,
    song_catalog,
    song_files,
)
from starloom.storage.table import create_scratch_table
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows
from tests.samples import make_log_df, make_play


def test_user_upsert_is_idempotent_and_preserves_data_on_failure(spark, awkward_dir):
    table = create_scratch_table(spark, users.USERS)
    log_df = activity_log(spark, awkward_dir)
    table.replace(prior_users(spark, awkward_dir))
    merged = users.upsert_users(table, log_df).drop("action").collect()
    rerun_df = users.upsert_users(table, log_df)
    assert_same_rows(rerun_df.drop("action"), merged)
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    with pytest.raises(PySparkException):
        upsert(
            table, table.read().withColumn("level", F.raise_error("lost")), ["user_id"]
        )
    assert_same_rows(table.read(), merged)


def test_song_upsert_is_order_independent_and_idempotent(spark, awkward_dir):
    songs = create_scratch_table(spark, catalog.SONGS)
    deliveries = create_scratch_table(spark, catalog.SONG_DELIVERIES)
    catalog.seed_songs(songs, song_catalog(spark, awkward_dir))
    files_df = song_files(spark, awkward_dir)
    expected = queries.catalog_upsert(spark, awkward_dir).drop("action").collect()
    catalog.upsert_songs(songs, deliveries, files_df.filter("hour(modified_at) = 3"))
    for batch_df in (files_df.filter("hour(modified_at) < 3"), files_df):
        catalog.upsert_songs(songs, deliveries, batch_df)
        assert_same_rows(songs.read().drop("modified_at"), expected)
    rejects = deliveries.rejects().collect()
    assert {row.reason for row in rejects} == {
        "blank",
        "malformed",
        "missing",
        "outside_prefix",
    }
    assert len(rejects) + deliveries.read().count() == files_df.count()


def test_incremental_merge_matches_global_deduplication(spark, data_dir):
    def precedence(row):
        return row.log_file, *(
            (text is None, text) for text in (row.userid, row.artist, row.song)
        )

    expected_by_key = {}
    for row in sorted(activity_log(spark, data_dir).collect(), key=precedence):
        key = (row.sessionid, row.iteminsession, row.ts)
        if row.page == "NextSong" and None not in key:
            start_time = datetime(1970, 1, 1) + timedelta(milliseconds=row.ts)
            values = (
                *key[:2],
                start_time,
                row.userid,
                row.artist,
                row.song,
                row.log_file,
            )
            expected_by_key.setdefault(key, values)
    assert_same_rows(
        queries.songplays_merge(spark, data_dir), list(expected_by_key.values())
    )


def test_merge_rewrites_only_loads_with_superseded_rows(spark):
    table = create_scratch_table(spark, plays.MERGED_PLAYS)

    def merge_log_file(log_file, *items):
        rows = [
            make_play(log_file=log_file, iteminsession=item, ts=item) for item in items
        ]
        plays.merge_plays(table, make_log_df(spark, rows))
        return set(table.read().inputFiles())

    initial_files = merge_log_file("c", 1)
    merge_log_file("d", 1, 2, 3)
    merge_log_file("e")
    assert initial_files < merge_log_file("b", 3, 4, None)
    expected = [(1, "c"), (2, "d"), (3, "b"), (4, "b")]
    assert_same_rows(table.read().select("iteminsession", "first_file"), expected)
    assert [row.field for row in table.rejects().collect()] == ["iteminsession"]


def test_merge_is_idempotent_and_rewrites_only_affected_day(spark):
    table = create_scratch_table(spark, plays.MERGED_PLAYS)
    rows = [
        make_play(log_file="b", iteminsession=0, ts=day * DAY_MS) for day in range(5)
    ]
    rows += [make_play(ts=None), make_play(ts=None), make_play(ts=1234, artist='"é')]

    def merge_batch(batch):
        plays.merge_plays(table, make_log_df(spark, batch))
        return set(table.read().inputFiles()), table.rejects().count(), table.loads()

    files, reject_count, loads = merge_batch(rows)
    assert reject_count == 3 and merge_batch(rows) == (files, reject_count, loads)
    files_after, _, _ = merge_batch(
        [make_play(log_file="a", iteminsession=0, ts=2 * DAY_MS)]
    )
    assert (
        len(files - files_after),
        len(files_after - files),
        table.read().count(),
    ) == (1, 1, 5)


def test_rematch_is_idempotent_and_preserves_matched_files(spark, awkward_dir):
    table = create_scratch_table(spark, plays.MATCHED_PLAYS)
    log_df = activity_log(spark, awkward_dir)
    catalog_df = song_catalog(spark, awkward_dir)
    plays.append_matched_plays(table, log_df, catalog_df)
    matched_files = {file for file in table.read().inputFiles() if "-matched" in file}
    expected = queries.rematch_late_catalog(spark, awkward_dir).collect()
    assert {row.source for row in expected} == {"catalog", "late", "none"}
    for _ in range(2):
        plays.rematch_plays(
            table, catalog.parse_late_records(song_files(spark, awkward_dir))
        )
        assert_same_rows(table.read().drop("length"), expected)
    assert matched_files and matched_files < set(table.read().inputFiles())


def test_fuzzy_catalog_match_agrees_with_brute_force(spark, data_dir):
    def normalize(text):
        lowered = unicodedata.normalize("NFC", text or "").lower()
        return re.sub(r"\s+", " ", lowered, flags=re.ASCII).strip(" ")

    records = song_catalog(spark, data_dir).collect()
    plays_df = (
        activity_log(spark, data_dir)
        .filter("page = 'NextSong'")
        .select("artist", "song")
    )
    catalog_keys = {(record.artist_name, record.title) for record in records}
    expected = []
    for (artist, song), count in Counter(map(tuple, plays_df.collect())).items():
        candidates = sorted(
            (
                edit_distance(normalize(song), normalize(row.title)),
                row.song_file,
                row.song_id,
                row.title,
            )
            for row in records
            if normalize(row.artist_name) == normalize(artist) != ""
            and normalize(song)
            and normalize(row.title)
        )
        if (artist, song) not in catalog_keys and candidates and candidates[0][0] <= 2:
            distance, _, song_id, title = candidates[0]
            expected.append((artist, song, song_id, title, distance, count))
    assert expected
    assert_same_rows(queries.fuzzy_catalog_match(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.songplays_merge, queries.fuzzy_catalog_match]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
