"""Tests that each model beats a naive baseline on held-out data and handles edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from starloom.functions.times import DAY_MS, HOUR_MS, start_of_day_ms
from starloom.models import forecast, lapse, queries, recommendations, segments
from starloom.plans.duckdb_sql import LISTENER_PLAYS, LISTENER_ROWS, PLAYS
from starloom.sources.datasets import activity_log
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_log_df, make_play

NEW_YEAR = date(2019, 1, 1)
NEW_YEAR_MS = start_of_day_ms(NEW_YEAR)
FORECAST_START = date(2019, 1, 14)


def get_listening_history(data_dir, condition):
    history = defaultdict(set)
    sql = f"SELECT user_id, artist FROM {LISTENER_PLAYS} WHERE artist IS NOT NULL AND {condition}"
    for user_id, artist in run_sql(data_dir, sql):
        history[user_id].add(artist)
    return history


def assert_valid_recommendations(rows, history):
    all_artists = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(history)
    for user_id, played in history.items():
        recs, expected_count = recs_by_user[user_id], min(10, len(all_artists - played))
        assert [row.place for row in recs] == list(range(1, expected_count + 1))
        assert (
            len({row.artist for row in recs} & (all_artists - played)) == expected_count
        )
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_history = get_listening_history(large_dir, f"ts < {NEW_YEAR_MS}")
    test_history = get_listening_history(large_dir, f"ts >= {NEW_YEAR_MS}")
    rows = queries.recommend_artists(spark, large_dir).collect()
    assert_valid_recommendations(rows, train_history)
    listener_counts = Counter(
        artist for played in train_history.values() for artist in played
    )
    popular = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_hits = sum(
        len(
            test_history[user_id]
            & set([artist for artist in popular if artist not in played][:10])
        )
        for user_id, played in train_history.items()
    )
    assert (
        sum(row.artist in test_history[row.user_id] for row in rows) > 2 * baseline_hits
    )


def test_recommendations_are_complete_and_exclude_played_artists(spark, data_dir):
    rows = queries.recommend_artists(spark, data_dir).collect()
    assert_valid_recommendations(
        rows, get_listening_history(data_dir, f"ts < {NEW_YEAR_MS}")
    )


def test_recommends_all_unplayed_artists_when_few_remain(spark):
    history = {
        1: set("abcdefghijklmnopqrstuvwxyz"),
        2: set("abcdefghijklmnopqrstuvw"),
        3: {"z"},
    }
    plays = [
        make_play(userid=str(user), artist=artist)
        for user in history
        for artist in history[user]
    ]
    log_df = make_log_df(
        spark, [*plays, make_play(userid="4", artist="too late", ts=NEW_YEAR_MS)]
    )
    assert_valid_recommendations(
        recommendations.recommend_artists(log_df, NEW_YEAR).collect(), history
    )


def test_lapse_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, large_dir):
    rows = (
        queries.predict_lapsed_listeners(spark, large_dir).filter("held_out").collect()
    )
    lapsed, retained = (
        np.array([r.risk for r in rows if r.lapsed == label]) for label in (True, False)
    )
    area_under_curve = (np.sign(lapsed[:, None] - retained[None, :]).mean() + 1) / 2
    assert area_under_curve >= 0.75
    assert np.mean([row.risk for row in rows]) == pytest.approx(
        len(lapsed) / len(rows), abs=0.05
    )


def test_all_listeners_seen_before_cutoff_are_labeled_and_scored(spark, data_dir):
    predictions_df = queries.predict_lapsed_listeners(spark, data_dir)
    labels_sql = f"""SELECT user_id, user_id % 5 = 0, max(ts) < {NEW_YEAR_MS} FROM {LISTENER_ROWS}
        GROUP BY user_id HAVING min(ts) < {NEW_YEAR_MS}"""
    assert_same_rows(predictions_df.drop("risk"), run_sql(data_dir, labels_sql))
    assert all(0 <= row.risk <= 1 for row in predictions_df.collect())


def test_lapse_risk_has_no_holdout_label_leakage(spark, sample_dir):
    log_df = activity_log(spark, sample_dir)
    filtered_df = log_df.filter(
        f"ts < {NEW_YEAR_MS} OR try_cast(userid AS BIGINT) % 5 <> 0"
    )
    full_risks, filtered_risks = (
        dict(
            lapse.predict_lapsed_listeners(df, NEW_YEAR)
            .select("user_id", "risk")
            .collect()
        )
        for df in (log_df, filtered_df)
    )
    assert full_risks == pytest.approx(filtered_risks, abs=1e-6)


def test_lapse_risk_handles_single_class_training_data(spark):
    log_df = make_log_df(spark, [make_play(userid="1"), make_play(userid="5")])
    assert all(
        0.5 < row.risk < 1
        for row in lapse.predict_lapsed_listeners(log_df, NEW_YEAR).collect()
    )


def test_segments_converge_to_compact_clusters(spark, large_dir):
    rows = queries.listener_segments(spark, large_dir).collect()
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_segment_features_are_play_shares_by_daypart(spark, awkward_dir):
    shares = ", ".join(
        f"avg((ts // {6 * HOUR_MS} % 4 = {daypart})::INT)" for daypart in range(4)
    )
    expected = run_sql(
        awkward_dir, f"SELECT user_id, {shares} FROM {LISTENER_PLAYS} GROUP BY 1"
    )
    assert_same_rows(
        queries.listener_segments(spark, awkward_dir).drop("segment"), expected
    )


def test_identical_listeners_share_a_segment_on_small_input(spark):
    log_df = make_log_df(
        spark,
        [
            make_play(userid="1"),
            make_play(userid="2"),
            make_play(userid="3", ts=DAY_MS - 1),
        ],
    )
    segment_by_user = dict(
        segments.listener_segments(log_df).select("user_id", "segment").collect()
    )
    assert segment_by_user[1] == segment_by_user[2] != segment_by_user[3]


def test_forecast_beats_mean_baseline_without_leakage(spark, large_dir):
    start_hour = start_of_day_ms(FORECAST_START) // HOUR_MS
    counts_sql = f"SELECT ts // {HOUR_MS}, count(*) FROM {PLAYS} GROUP BY 1"
    hourly_counts = Counter(dict(run_sql(large_dir, counts_sql)))
    rows = sorted(queries.forecast_hourly_plays(spark, large_dir).collect())
    hours = [datetime(2019, 1, 14) + timedelta(hours=hour) for hour in range(336)]
    assert [row[:2] for row in rows] == [
        (hour, hourly_counts[start_hour + i]) for i, hour in enumerate(hours)
    ]
    baseline = (
        sum(hourly_counts[hour] for hour in range(start_hour - 672, start_hour)) / 672
    )
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error <= 0.8 * sum(abs(baseline - row.actual) for row in rows)

    train_df = activity_log(spark, large_dir).filter(f"ts < {start_hour * HOUR_MS}")
    train_only_rows = sorted(
        forecast.forecast_hourly_plays(train_df, FORECAST_START).collect()
    )
    assert [row.forecast for row in train_only_rows] == pytest.approx(
        [row.forecast for row in rows]
    )


def test_forecast_uses_full_play_history(spark):
    cutoff = date(2019, 6, 1)
    log_df = make_log_df(
        spark, [make_play(ts=start_of_day_ms(cutoff) - 13 * 7 * DAY_MS)]
    )
    first_hour = forecast.forecast_hourly_plays(log_df, cutoff, hours=1).first()
    assert first_hour.forecast > 0


def test_empty_input_returns_no_listeners_and_zero_forecast(spark, empty_dir):
    assert queries.recommend_artists(spark, empty_dir).collect() == []
    assert queries.predict_lapsed_listeners(spark, empty_dir).collect() == []
    assert queries.listener_segments(spark, empty_dir).collect() == []
    forecast_df = queries.forecast_hourly_plays(spark, empty_dir).drop("hour_start")
    assert_same_rows(forecast_df, [(0, 0.0)] * 336)
