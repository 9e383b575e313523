"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each pass roughly halves the longest path, so even long chains converge in a few passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import salted_join
from starloom.storage.scratch import ScratchDirectory


def find_component_roots(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two columns of non-null nodes. Direction, duplicates and self-loops are ignored.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = scratch.materialize(
        oriented_edges.filter("node <> root").distinct()
    )
    while not _is_forest_of_stars(current_edges):
        previous_edges = current_edges
        current_edges = scratch.materialize(_small_star(_large_star(current_edges)))
        scratch.release(previous_edges)
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS smallest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    relinked = joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked.distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
