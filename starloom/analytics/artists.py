"""Artist analytics: audience similarity, community detection, PageRank and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.sessions import pair_consecutive_plays
from starloom.functions.text import has_content
from starloom.graphs.communities import detect_bipartite_communities
from starloom.graphs.components import find_component_roots
from starloom.graphs.pagerank import pagerank
from starloom.operators.joins import salted_join
from starloom.operators.ranking import top_per_group
from starloom.operators.similarity import find_overlapping_sets
from starloom.plans.events import filter_listener_events, plays
from starloom.storage.scratch import ScratchDirectory


def get_listener_artist_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct (user_id, artist) pairs from listener plays."""
    listener_plays = filter_listener_events(plays(log)).filter("artist IS NOT NULL")
    return listener_plays.select("user_id", "artist").distinct()


def find_similar_artists(
    log: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each artist's `top_n` most similar artists, ranked by exact audience overlap."""
    scratch = ScratchDirectory(log.sparkSession)
    pairs = find_overlapping_sets(
        get_listener_artist_pairs(log), "artist", "user_id", min_shared, scratch
    )
    top_pairs = top_per_group(
        pairs, ["name"], [F.desc("similarity"), "other_name"], top_n
    )
    return top_pairs.selectExpr(
        "name AS artist", "place", "other_name AS other_artist", "shared", "similarity"
    )


def detect_artist_communities(log: DataFrame) -> DataFrame:
    """Assign each played artist to a community based on shared listeners.

    Returns artist, listeners, scene and scene_size. `scene` is the community label: the name of
    the member artist with the most listeners.
    """
    scratch = ScratchDirectory(log.sparkSession)
    edges = scratch.materialize(get_listener_artist_pairs(log))
    artists = detect_bipartite_communities(edges, "user_id", "artist", scratch).items
    communities = artists.groupBy("community").agg(
        F.expr("min(struct(-degree, artist)).artist AS scene"),
        F.expr("count(*) AS scene_size"),
    )
    labeled_artists = salted_join(artists, communities, ["community"])
    return labeled_artists.selectExpr(
        "artist", "degree AS listeners", "scene", "scene_size"
    )


def compute_artist_pagerank(log: DataFrame) -> DataFrame:
    """Compute PageRank over artist-to-artist transitions within sessions.

    Returns artist, score and incoming (the number of transitions into the artist).
    """
    scratch = ScratchDirectory(log.sparkSession)
    # A play that ends its session or precedes the same artist has no target but still adds a node.
    transitions = pair_consecutive_plays(log, "artist").selectExpr(
        "artist AS source", "nullif(next.artist, artist) AS target"
    )
    edges = scratch.materialize(
        transitions.groupBy("source", "target").agg(F.expr("count(*) AS weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, target, weight) AS (node, weight)"
    ).dropna()
    nodes = endpoints.groupBy("node").agg(F.expr("sum(weight) AS incoming"))
    ranked = pagerank(nodes, edges.filter("target IS NOT NULL"), scratch)
    return ranked.selectExpr("node AS artist", "score", "incoming")


def resolve_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group artist ids that are linked by a shared artist name, directly or transitively.

    Returns artist_id, group_id (the group's smallest id) and group_size. Linking each id only to
    the smallest id for its name gives the same connected components as linking every pair.
    """
    records = catalog.filter(has_content("artist_id"))
    named_records = records.filter(has_content("artist_name"))
    id_name_pairs = named_records.select("artist_id", "artist_name").distinct()
    min_ids = id_name_pairs.groupBy("artist_name").agg(
        F.expr("min(artist_id) AS anchor")
    )
    edges = salted_join(id_name_pairs, min_ids, ["artist_name"]).select(
        "artist_id", "anchor"
    )
    roots = find_component_roots(edges, ScratchDirectory(catalog.sparkSession)).toDF(
        "artist_id", "root"
    )

    ids = records.select("artist_id").distinct().join(roots, "artist_id", "left")
    memberships = ids.selectExpr("artist_id", "coalesce(root, artist_id) AS group_id")
    non_root_counts = roots.groupBy(F.expr("root AS group_id")).count()
    return salted_join(memberships, non_root_counts, ["group_id"], "left").selectExpr(
        "artist_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )
