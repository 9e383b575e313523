"""Weighted PageRank by power iteration.

Teleportation is routed through a virtual hub node. This models damping and dangling nodes as
ordinary edges, so each iteration is a single join and sum and needs no global total from the
previous one. The stationary distribution, normalised over the real nodes, is exactly PageRank.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import unique_row_id
from starloom.operators.joins import lookup
from starloom.operators.literals import create_literal_df
from starloom.storage.scratch import ScratchDirectory

_HUB_NODE_ID = -1
# Without a self-loop on the hub, scores would oscillate in graphs with many dangling nodes.
_HUB_SELF_LOOP_PROBABILITY = 0.5
_SCORE_DDL = "id bigint, score double"
_ITERATIONS_PER_PASS = 8
# Every broadcast passes through the driver, so this caps total score rows across all iterations.
_MOST_BROADCAST_SCORES = 1_000_000
_TRANSITIONS_PER_TASK = 4_000_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: ScratchDirectory,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return `nodes` with a PageRank `score` column that sums to 1.

    `nodes` must be unique on `node`. `edges` has source, target and a positive weight. A node
    without outgoing edges distributes its score evenly across all nodes. Iteration stops when
    the relative change in every score over a full pass of iterations is below `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The walk settles only for a damping below 1 and a tolerance above 0"
        )
    indexed_nodes = scratch.materialize(nodes.withColumn("id", unique_row_id()))
    node_count = indexed_nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = scratch.materialize(
        _build_transitions(indexed_nodes, edges, node_count, damping)
    )

    hub = create_literal_df(
        nodes.sparkSession,
        [(_HUB_NODE_ID, (1 - damping) / (1 - _HUB_SELF_LOOP_PROBABILITY))],
        _SCORE_DDL,
    )
    scores = initial_scores = indexed_nodes.select(
        "id", F.lit(1 / node_count).alias("score")
    ).union(hub)
    estimated_iterations = math.log(tolerance, damping) if damping else 0
    use_broadcast = (
        node_count * max(estimated_iterations, _ITERATIONS_PER_PASS)
        <= _MOST_BROADCAST_SCORES
    )
    with _score_joiner(transitions, use_broadcast) as join_scores:
        while True:
            next_scores = scores
            for _ in range(_ITERATIONS_PER_PASS):
                next_scores = _propagate_scores(join_scores(next_scores))
            previous_scores, scores = scores, scratch.materialize(next_scores)
            baseline = previous_scores.toDF("id", "before").hint(
                "broadcast" if use_broadcast else "merge"
            )
            comparison = scores.join(baseline, "id").filter(f"id <> {_HUB_NODE_ID}")
            max_change, total_score = comparison.selectExpr(
                "max(abs(before / score - 1))", "sum(score)"
            ).first()
            if previous_scores is not initial_scores:
                scratch.release(previous_scores)
            if max_change < tolerance:
                ranked = indexed_nodes.join(scores, "id").drop("id")
                return ranked.withColumn("score", F.col("score") / total_score)


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the transition probabilities from `id` to `next_id`, which sum to 1 for each `id`."""
    out_weights = edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(weight) AS outflow")
    )
    sources = indexed_nodes.join(out_weights, "node", "left").selectExpr(
        "node AS source", "id", "outflow"
    )
    targets = indexed_nodes.selectExpr("node AS target", "id AS next_id")
    indexed_edges = lookup(lookup(edges, sources, ["source"]), targets, ["target"])
    hub_self_loop = [(_HUB_NODE_ID, _HUB_NODE_ID, _HUB_SELF_LOOP_PROBABILITY)]
    return (
        indexed_edges.selectExpr(
            "id", "next_id", f"{damping}D * weight / outflow AS chance"
        )
        .union(
            sources.selectExpr(
                "id", f"{_HUB_NODE_ID}L", f"IF(outflow IS NULL, 1, {1 - damping}D)"
            )
        )
        .union(
            indexed_nodes.selectExpr(
                f"{_HUB_NODE_ID}L", "id", f"{1 - _HUB_SELF_LOOP_PROBABILITY}D / {size}"
            )
        )
        .union(
            create_literal_df(
                edges.sparkSession,
                hub_self_loop,
                "id bigint, next_id bigint, chance double",
            )
        )
    )


@contextmanager
def _score_joiner(
    moves: DataFrame, broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins scores to transitions on `id` without reshuffling transitions.

    Unless scores are broadcast, the transitions are partitioned once and cached, and only scores
    are shuffled. Skewed keys, such as the hub, are salted if they exceed a quarter of a partition.
    """
    if broadcast:
        yield lambda scores: moves.join(F.broadcast(scores), "id")
        return
    transition_count = moves.count()
    num_partitions = max(
        moves.sparkSession.sparkContext.defaultParallelism,
        transition_count // _TRANSITIONS_PER_TASK,
    )
    # Safe to collect: fewer than 4 * num_partitions keys can exceed the threshold.
    skewed_keys = (
        moves.groupBy("id")
        .count()
        .filter(F.col("count") > transition_count / (4 * num_partitions))
        .collect()
    )
    num_salts = F.when(
        F.col("id").isin([row.id for row in skewed_keys]), num_partitions
    ).otherwise(1)
    salted_transitions = moves.withColumn("share", F.pmod(F.hash("next_id"), num_salts))
    partitioned_transitions = salted_transitions.repartition(
        num_partitions, "id", "share"
    ).persist()

    def join_scores(scores: DataFrame) -> DataFrame:
        replicated_scores = scores.withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        partitioned_scores = replicated_scores.repartition(
            num_partitions, "id", "share"
        ).hint("shuffle_hash")
        return partitioned_transitions.join(partitioned_scores, ["id", "share"])

    try:
        partitioned_transitions.count()
        yield join_scores
    finally:
        partitioned_transitions.unpersist()


def _propagate_scores(scored_transitions: DataFrame) -> DataFrame:
    return scored_transitions.groupBy(F.expr("next_id AS id")).agg(
        F.expr("sum(score * chance) AS score")
    )
