"""Group duplicates into connected components without collecting the verified edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.graphs.components import find_component_roots
from starloom.llm.execution import Columns, map_groups, checkpoint_to_scratch
from starloom.operators.joins import lookup, salted_join
from starloom.storage.scratch import ScratchDirectory

EDGES_DDL = "node long, root long"
_EDGES_PER_TASK = 1_000_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Contract each component to a star, with one edge from each other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}


def resolve_roots(
    edges: DataFrame, scratch: ScratchDirectory, per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` in `edges` with the `root` of its connected component.

    Each task first contracts a bounded partition of the edges locally, which saves most iterations
    of the distributed algorithm. Sizing the partitions triggers a count, so `edges` should already
    be materialized.
    """
    num_tasks = edges.count() // per_task + 1
    partitioned_edges = edges.toDF("a", "b").withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks))
    )

    def contract_partition(partition: pa.Table) -> Columns:
        return contract_to_stars(partition["a"].to_numpy(), partition["b"].to_numpy())

    return find_component_roots(
        map_groups(partitioned_edges, ["share"], contract_partition, EDGES_DDL), scratch
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if it is not in `roots`."""
    return lookup(df, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_id(
    nodes: DataFrame, roots: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Add `root`, `component_id` (minimum `first_id`) and `component_nodes` (node count)."""
    nodes_with_root = checkpoint_to_scratch(with_root(nodes, roots), scratch)
    components = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("component_nodes")
    )
    return salted_join(nodes_with_root, components, ["root"])
