"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from starloom.analytics import duckdb_sql, queries, sketches
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_log_df, make_play


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (queries.approx_artist_listeners, duckdb_sql.EXACT_ARTIST_LISTENERS),
        (queries.approx_listener_rollup, duckdb_sql.EXACT_LISTENER_ROLLUP),
    ],
    ids=["artists", "periods"],
)
def test_listener_estimates_are_within_error_bounds(spark, folder, query, exact):
    exact_counts = {row[:-1]: row[-1] for row in run_sql(folder, exact)}
    estimates = query(spark, folder).collect()
    assert_same_rows([row[:-1] for row in estimates], list(exact_counts))
    for row in estimates:
        assert abs(row.listeners - exact_counts[row[:-1]]) <= max(
            2, 0.05 * exact_counts[row[:-1]]
        )


def test_session_quantiles_are_observed_lengths_within_rank_error(spark, folder):
    lengths_by_week = dict(run_sql(folder, duckdb_sql.EXACT_SESSION_LENGTHS))
    estimates = queries.approx_session_quantiles(spark, folder).collect()
    assert len(estimates) == len(lengths_by_week)
    for week_start, session_count, *quantiles in estimates:
        lengths = lengths_by_week[week_start]
        assert session_count == len(lengths)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lengths
            assert (
                sum(length < value for length in lengths) / session_count <= q + 0.005
            )
            assert (
                sum(length <= value for length in lengths) / session_count >= q - 0.005
            )


def assert_finds_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(row.artist, row.song): row.plays for row in rows}
    assert all(row.total_plays == total for row in rows)
    assert {
        song for song, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for song, estimate in estimates.items():
        assert exact_counts[song] >= 0.001 * total
        assert abs(estimate - exact_counts[song]) <= 0.0005 * total


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder):
    exact_counts = {
        row[:2]: row[2] for row in run_sql(folder, duckdb_sql.EXACT_SONG_PLAYS)
    }
    assert_finds_heavy_hitters(
        queries.approx_heavy_songs(spark, folder).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 401 < 9 THEN id % 401 ELSE id END) song"
    log_df = spark.range(300_000).selectExpr(
        "'NextSong' AS page", "'a' AS artist", song_expr
    )
    exact_counts = {
        row[:2]: row[2] for row in log_df.groupBy("artist", "song").count().collect()
    }
    assert_finds_heavy_hitters(
        sketches.find_heavy_hitter_songs(log_df).collect(), exact_counts
    )


def test_heavy_hitter_artist_title_keys_do_not_collide(spark):
    songs = [("a", "bc"), ("ab", "c"), ("", "1:x"), ("😀:", "")]
    log_df = make_log_df(
        spark, [make_play(artist=artist, song=song) for artist, song in songs]
    )
    assert_same_rows(
        sketches.find_heavy_hitter_songs(log_df), [(*song, 1, 4) for song in songs]
    )
