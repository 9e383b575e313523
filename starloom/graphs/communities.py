"""Bipartite community detection, e.g. for listeners and artists (Barber, Phys. Rev. E 76, 2007).

Every item starts in its own community. Each pass updates one side and then the other, assigning
each node to the community where its edge count most exceeds the expected count. Moving single
nodes cannot unite two halves of one community, so communities are merged between passes. Both
steps increase modularity and are linear in the number of edges: nodes on the same side are never
compared pairwise, and nothing is collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.graphs.components import find_component_roots
from starloom.operators.joins import lookup, salted_join
from starloom.storage.scratch import ScratchDirectory


@dataclass(frozen=True)
class Communities:
    """Each side's nodes with their `community` and `degree`, and the resulting modularity."""

    members: DataFrame
    items: DataFrame
    modularity: float


def detect_bipartite_communities(
    edges: DataFrame, member_col: str, item_col: str, scratch: ScratchDirectory
) -> Communities:
    """Assign nodes to communities, given distinct non-null (`member_col`, `item_col`) edges.

    The number of communities is not fixed, and each has a non-negative ID. Iteration stops when
    no merge improves modularity. The result is deterministic for a given set of edges.
    """
    edges_with_degrees = edges.select(member_col, item_col)
    for node_col in (member_col, item_col):
        degrees = edges.groupBy(node_col).agg(F.expr(f"count(*) AS {node_col}_degree"))
        edges_with_degrees = lookup(edges_with_degrees, degrees, [node_col])
    edges_with_degrees = scratch.materialize(edges_with_degrees)
    edge_count = max(edges_with_degrees.count(), 1)

    def reassign_nodes(items: DataFrame) -> Communities:
        members = scratch.materialize(
            _assign_best_communities(
                edges_with_degrees, member_col, items, item_col, edge_count
            )
        )
        items = scratch.materialize(
            _assign_best_communities(
                edges_with_degrees, item_col, members, member_col, edge_count
            )
        )
        (excess,) = items.selectExpr("sum(excess)").first()
        return Communities(members, items, (excess or 0) / edge_count)

    def try_merge_communities(current: Communities) -> Communities | None:
        """Apply all candidate merges at once; return None if modularity cannot be improved.

        If that brings no gain, fall back to mutual pairs only, which cannot over-merge.
        """
        with ScratchDirectory(edges.sparkSession) as merge_scratch:
            candidates = merge_scratch.materialize(
                _find_merge_partners(
                    edges_with_degrees, current, member_col, item_col, edge_count
                )
            )
            if candidates.isEmpty():
                return None
            for merge_pairs in (
                candidates,
                candidates.intersect(candidates.select("partner", "community")),
            ):
                community_mapping = find_component_roots(
                    merge_pairs, merge_scratch
                ).toDF("community", "home")
                mapped_items = salted_join(
                    current.items, community_mapping, ["community"], "left"
                )
                merged = reassign_nodes(
                    mapped_items.withColumn(
                        "community", F.coalesce("home", "community")
                    )
                )
                if merged.modularity > current.modularity:
                    return merged
                scratch.release(merged.members, merged.items)
        return None

    initial_community = F.expr(
        f"shiftrightunsigned(xxhash64({item_col}), 1) AS community"
    )
    current = reassign_nodes(
        edges.groupBy(item_col).agg(F.expr("count(*) AS degree"), initial_community)
    )
    while improved := try_merge_communities(current):
        scratch.release(current.members, current.items)
        current = improved
    scratch.release(edges_with_degrees)
    return current


def _shares(nodes: DataFrame, edge_count: int) -> DataFrame:
    """Compute, per community, the fraction of all edges incident to one side's nodes."""
    return nodes.groupBy("community").agg(
        F.expr(f"sum(degree) / {edge_count} AS share")
    )


def _assign_best_communities(
    edges: DataFrame,
    node_col: str,
    neighbours: DataFrame,
    neighbour_col: str,
    edge_count: int,
) -> DataFrame:
    shares = _shares(neighbours, edge_count)
    neighbour_communities = lookup(
        neighbours.select(neighbour_col, "community"), shares, ["community"]
    )
    neighbour_counts = (
        lookup(edges, neighbour_communities, [neighbour_col])
        .groupBy(node_col, F.expr(f"{node_col}_degree AS degree"), "community", "share")
        .count()
    )
    best_community = F.expr(
        "max(struct(count - degree * share AS excess, community)) AS best"
    )
    return (
        neighbour_counts.groupBy(node_col, "degree")
        .agg(best_community)
        .select(node_col, "degree", "best.*")
    )


def _find_merge_partners(
    edges: DataFrame,
    communities: Communities,
    member_col: str,
    item_col: str,
    edge_count: int,
) -> DataFrame:
    """Find the best merge `partner` for each community that has a positive modularity gain."""
    labelled_edges = lookup(
        edges,
        communities.members.selectExpr(member_col, "community AS a"),
        [member_col],
    )
    labelled_edges = lookup(
        labelled_edges,
        communities.items.selectExpr(item_col, "community AS b"),
        [item_col],
    )
    pairs = labelled_edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (community, partner)"
    )
    pairs = pairs.groupBy("community", "partner").count()

    side_shares = (
        _shares(nodes, edge_count) for nodes in (communities.members, communities.items)
    )
    shares = (
        next(side_shares)
        .toDF("id", "members")
        .join(next(side_shares).toDF("id", "items"), "id", "full")
    )
    for role in ("community", "partner"):
        role_shares = shares.fillna(0).toDF(role, f"{role}_members", f"{role}_items")
        pairs = lookup(pairs, role_shares, [role])
    expected_share_sql = (
        "community_members * partner_items + partner_members * community_items"
    )
    gains = pairs.withColumn(
        "gain", F.expr(f"count / {edge_count} - ({expected_share_sql})")
    ).filter("gain > 0")
    # Large partners can show large gains by chance, so scale each gain by its estimated noise.
    best_partner_sql = "max(struct(gain / sqrt(partner_members + partner_items), partner)).partner AS partner"
    return gains.groupBy("community").agg(F.expr(best_partner_sql))
