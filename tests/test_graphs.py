"""Tests for connected components, PageRank and community detection against known results."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from starloom.analytics import artists, queries
from starloom.graphs import pagerank
from starloom.graphs.components import find_component_roots
from starloom.operators.literals import create_literal_df
from starloom.storage.scratch import ScratchDirectory
from tests.brute_force import exact_pagerank
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_log_df, make_play


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(600), 600)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (5000, 5000),
    ]
    with ScratchDirectory(spark) as scratch:
        roots = find_component_roots(
            create_literal_df(spark, edges * 2, "a int, b int"), scratch
        )
        expected_star_roots = [(node, 1000) for node in [*range(1001, 1300), 2000]]
        assert_same_rows(
            roots, [(node, 0) for node in range(1, 600)] + expected_star_roots
        )


@pytest.mark.parametrize(
    ("edges", "most_broadcast"),
    [([], 10), ([("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "d", 2)], 0)],
)
def test_pagerank_converges_to_exact_solution(
    spark, monkeypatch, edges, most_broadcast
):
    monkeypatch.setattr(pagerank, "_MOST_BROADCAST_SCORES", most_broadcast)
    nodes_df = create_literal_df(spark, zip("abcde"), "node string")
    edges_df = create_literal_df(
        spark, edges, "source string, target string, weight bigint"
    )
    with ScratchDirectory(spark) as scratch:
        scores = dict(pagerank.pagerank(nodes_df, edges_df, scratch).collect())
    assert scores == pytest.approx(exact_pagerank("abcde", edges), abs=1e-8)


def test_artist_pagerank_matches_exact_solution(spark, data_dir):
    plays = run_sql(
        data_dir,
        """SELECT DISTINCT sessionid, ts, artist FROM activity_log WHERE page = 'NextSong'
        AND sessionid IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL ORDER BY ALL""",
    )
    transitions = [
        (a[2], b[2], 1) for a, b in pairwise(plays) if a[0] == b[0] and a[2] != b[2]
    ]
    expected = exact_pagerank(sorted({play[2] for play in plays}), transitions)
    in_degrees = Counter(target for _, target, _ in transitions)
    ranked = queries.artist_flow_rank(spark, data_dir).collect()
    assert {row.artist: row.score for row in ranked} == pytest.approx(
        expected, abs=1e-8
    )
    assert all(row.incoming == in_degrees[row.artist] for row in ranked)


def test_detects_planted_communities_despite_noise_and_shared_account(spark):
    rng = random.Random(5)
    all_artists = [f"{genre}{i}" for genre in "abcd" for i in range(25)]
    plays = [make_play(userid="9999", artist=artist) for artist in all_artists]
    plays += [make_play(userid="", artist="a0"), make_play(artist=None)]
    for listener in range(400):
        genre_artists = [
            artist for artist in all_artists if artist[0] == "abcd"[listener % 4]
        ]
        played_artists = rng.sample(genre_artists, 10) + rng.sample(all_artists, 2)
        plays += [
            make_play(userid=str(listener), artist=artist) for artist in played_artists
        ]
    memberships = artists.detect_artist_communities(make_log_df(spark, plays)).collect()
    assert sorted(row.artist for row in memberships) == sorted(all_artists)
    assert all(
        row.scene[0] == row.artist[0] and row.scene_size == 25 for row in memberships
    )


def test_many_disconnected_communities_are_not_merged(spark):
    rng = random.Random(6)
    plays = [
        make_play(
            userid=str(100 * community + listener), artist=f"{community}/{artist}"
        )
        for community in range(600)
        for listener in range(8)
        for artist in rng.sample(range(6), 4)
    ]
    memberships = artists.detect_artist_communities(make_log_df(spark, plays)).collect()
    assert len({row.scene for row in memberships}) == 600
    assert all(
        row.scene.split("/")[0] == row.artist.split("/")[0] for row in memberships
    )


@pytest.mark.parametrize(
    "query", [queries.artist_flow_rank, queries.artist_communities]
)
def test_empty_input_returns_no_artists(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_pagerank_limits_total_broadcast_scores_across_iterations(spark, monkeypatch):
    node_ids = [f"n{i}" for i in range(40)]
    broadcasts = []
    edges = [("n0", node_id, i) for i, node_id in enumerate(node_ids) if i] + [
        ("n1", "n0", 1)
    ]
    monkeypatch.setattr(pagerank, "_MOST_BROADCAST_SCORES", 100)
    monkeypatch.setattr(pagerank.F, "broadcast", lambda df: broadcasts.append(df) or df)
    nodes_df = create_literal_df(spark, zip(node_ids), "node string")
    edges_df = create_literal_df(
        spark, edges, "source string, target string, weight bigint"
    )
    with ScratchDirectory(spark) as scratch:
        scores = dict(pagerank.pagerank(nodes_df, edges_df, scratch).collect())
    assert scores == pytest.approx(exact_pagerank(node_ids, edges), rel=1e-6)
    assert len(broadcasts) * len(node_ids) <= 100
