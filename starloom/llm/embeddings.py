"""Cluster near-duplicate vectors using random-projection LSH (based on Charikar, STOC 2002).

Each pass computes a signature per distinct vector from the signs of 64 random projections and
sorts by it. Similar vectors share a long prefix, so each is compared with a bounded window of the
following vectors. Verified pairs from all passes are merged into connected components. Each task
immediately contracts its edges to star graphs, so a dense cluster's full edge list is never
materialized.

The number of passes is based on a target prefix length, and vectors sharing that prefix form a
bucket. In dense regions a bucket can exceed the window, and its remaining comparisons run in
bounded tiles. Two vectors that share a bucket in any pass are therefore either compared or already
connected, regardless of data skew.

A window cannot cover all of a vector's neighbors in a dense cluster, so exact edge counts are
computed afterwards within each component. Core vectors, those within half the threshold angle of
the component's centroid, form a clique and only need to be counted. The rest are compared with the
whole component by matrix multiplication in bounded tiles.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import matrix_to_list_array
from starloom.llm.execution import (
    Columns,
    fingerprint,
    map_groups,
    checkpoint_to_scratch,
    with_computed_columns,
)
from starloom.llm.grouping import (
    EDGES_DDL,
    resolve_roots,
    contract_to_stars,
    with_component_id,
    with_root,
)
from starloom.operators.joins import lookup, salted_join
from starloom.operators.numbering import number_rows
from starloom.storage.scratch import ScratchDirectory

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    " AND exists(embedding, x -> x <> 0)"
)
# Signatures of real data are skewed; a longer prefix keeps most buckets within the window size.
_SPARE_BITS = 2
_BUCKET_KEYS = ["pass", "width", "prefix"]


@dataclass(frozen=True)
class ProjectionSearch:
    """Similarity threshold and LSH settings for near-duplicate search.

    The number of passes is chosen so that a pair exactly at `threshold` is found with probability
    `recall`. `block_rows` and `passes_at_once` limit memory and disk usage and do not affect the
    result.
    """

    threshold: float = 0.95
    window: int = 256
    recall: float = 0.99
    block_rows: int = 2048
    passes_at_once: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        if not 0 < self.window <= self.block_rows:
            raise ValueError("The window must be positive and no longer than a block")

    def prefix_bits(self, num_vectors: int) -> float:
        """Return a prefix length that keeps the average bucket well below the window size."""
        return math.log2(max(num_vectors / self.window, 1)) + _SPARE_BITS

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to reach `recall`.

        Each pass finds every pair that shares the prefix, rounded down to whole bits.
        """
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def group_similar_embeddings(
    vectors_df: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold.
    `n_links` counts the other rows directly linked to a row. `component_id` is the minimum ID in
    the connected component, and the row with that ID is marked `kept`. Search cost is quadratic in
    the size of a dense group of vectors that are close but not connected. Counting is quadratic in
    the size of a large, loosely connected component; `count_links=False` skips it and omits
    `n_links`.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no
    links. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other. A row with a null ID is kept only if every ID in its component is null. Empty input
    produces empty output, and extra columns are ignored.
    """
    spark = vectors_df.sparkSession
    fingerprint_col = F.when(
        F.expr(_IS_VALID_EMBEDDING), fingerprint(F.col("embedding"))
    ).alias("fingerprint")
    hashed_df = vectors_df.select("vec_id", "embedding", fingerprint_col)
    with ScratchDirectory(spark) as scratch:
        nodes_df = (
            hashed_df.dropna(subset="fingerprint")
            .groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        nodes_df = checkpoint_to_scratch(
            nodes_df.withColumn("node", F.monotonically_increasing_id()), scratch
        )
        roots_df = _find_components(nodes_df, search, scratch)
        labels_df = checkpoint_to_scratch(
            with_component_id(nodes_df.drop("embedding"), roots_df, scratch), scratch
        )
        count_exprs = []
        if count_links:
            clustered_df = labels_df.filter("component_nodes > 1").select(
                "node", "root"
            )
            members_df = checkpoint_to_scratch(
                lookup(nodes_df, clustered_df, ["node"]), scratch
            )
            labels_df = labels_df.join(
                _count_linked_rows(members_df, search, scratch), "node", "left"
            )
            count_exprs = ["coalesce(linked_rows, copies, 1) - 1 AS n_links"]

        result_df = salted_join(
            hashed_df.drop("embedding"), labels_df, ["fingerprint"], "left"
        ).selectExpr(
            "vec_id",
            *count_exprs,
            "coalesce(component_id, vec_id) AS component_id",
            "vec_id <=> coalesce(component_id, vec_id) AS kept",
        )
        return checkpoint_to_scratch(result_df, ScratchDirectory(spark))


def _find_components(
    nodes_df: DataFrame, search: ProjectionSearch, scratch: ScratchDirectory
) -> DataFrame:
    """Find connected components from window edges, then merge them using oversized buckets' edges."""
    num_vectors = nodes_df.count()
    ranked_df = _rank_by_signature(nodes_df, num_vectors, search, scratch)
    roots_df = resolve_roots(
        _find_window_edges(nodes_df, num_vectors, ranked_df, search, scratch), scratch
    )
    shards_df = _split_large_buckets(ranked_df, roots_df, search, scratch)
    edge_dfs = _find_bucket_edges(nodes_df, num_vectors, shards_df, search, scratch)
    return (
        resolve_roots(reduce(DataFrame.union, edge_dfs, roots_df), scratch)
        if edge_dfs
        else roots_df
    )


def _rank_by_signature(
    nodes_df: DataFrame,
    num_vectors: int,
    search: ProjectionSearch,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each node's `prefix` and rank (`place`) per pass. The sort excludes the embeddings."""
    signature_fn = partial(_compute_signatures, search.passes(num_vectors), search.seed)
    signatures_df = with_computed_columns(
        nodes_df,
        {"embedding": F.col("embedding")},
        signature_fn,
        "signatures array<long>",
    )
    exploded_df = signatures_df.select(
        "node",
        F.size("embedding").alias("width"),
        F.xxhash64("fingerprint").alias("tie"),
        F.posexplode_outer("signatures").alias("pass", "signature"),
    )
    sorted_df = checkpoint_to_scratch(exploded_df, scratch).orderBy(
        "pass", "width", "signature", "tie"
    )
    prefix = F.shiftright("signature", 64 - int(search.prefix_bits(num_vectors))).alias(
        "prefix"
    )
    return number_rows(
        sorted_df.select("node", "pass", "width", prefix), "place", scratch
    )


def _find_window_edges(
    nodes_df: DataFrame,
    num_vectors: int,
    ranked_df: DataFrame,
    search: ProjectionSearch,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return spanning edges for the sliding-window matches of all passes.

    Vectors are assigned by rank to blocks that overlap by one window, so the result does not depend
    on how the sort was partitioned.
    """
    window_start_expr = f"greatest(place - {search.window}, 0)"
    blocks_expr = f"sequence({window_start_expr} DIV {search.block_rows}, place DIV {search.block_rows})"

    edge_dfs = []
    for first_pass in range(0, search.passes(num_vectors), search.passes_at_once):
        batch_df = ranked_df.filter(
            F.col("pass").between(first_pass, first_pass + search.passes_at_once - 1)
        )
        vectors_df = lookup(batch_df, nodes_df.select("node", "embedding"), ["node"])
        blocks_df = vectors_df.withColumn("block", F.explode(F.expr(blocks_expr)))
        edges_df = map_groups(
            blocks_df,
            ["pass", "width", "block"],
            partial(_compare_block, search),
            EDGES_DDL,
        )
        edge_dfs.append(checkpoint_to_scratch(edges_df, scratch))
    return reduce(DataFrame.union, edge_dfs)


def _split_large_buckets(
    ranked_df: DataFrame,
    roots_df: DataFrame,
    search: ProjectionSearch,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Split each bucket larger than the window into shards of about `block_rows` nodes.

    Each shard (`share`) must be compared with the bucket's first `partners` shards. Shards of the
    bucket's largest component are numbered last and are not compared with each other, so a bucket
    that is already connected needs no comparisons.
    """
    large_buckets_df = (
        ranked_df.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > search.window)
    )
    members_df = salted_join(
        ranked_df.drop("place"),
        checkpoint_to_scratch(large_buckets_df.select(*_BUCKET_KEYS), scratch),
        _BUCKET_KEYS,
    )
    members_df = checkpoint_to_scratch(with_root(members_df, roots_df), scratch)
    component_sizes_df = members_df.groupBy(*_BUCKET_KEYS, "root").agg(
        F.count("*").alias("nodes")
    )
    shard_counts_df = component_sizes_df.groupBy(*_BUCKET_KEYS).agg(
        F.expr("max(struct(nodes, root)).root AS largest"),
        F.expr(f"ceil(max(nodes) / {search.block_rows}) AS inside"),
        F.expr(f"ceil((sum(nodes) - max(nodes)) / {search.block_rows}) AS outside"),
    )
    shards_df = salted_join(
        members_df,
        checkpoint_to_scratch(shard_counts_df.filter("outside > 0"), scratch),
        _BUCKET_KEYS,
    ).selectExpr(
        *_BUCKET_KEYS,
        "node",
        "root",
        "IF(root = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
        " AS share",
        "IF(root = largest, outside, outside + inside) AS partners",
    )
    return checkpoint_to_scratch(shards_df, scratch)


def _find_bucket_edges(
    nodes_df: DataFrame,
    num_vectors: int,
    shards_df: DataFrame,
    search: ProjectionSearch,
    scratch: ScratchDirectory,
) -> list[DataFrame]:
    """Find edges between components, using one tile for each pair of shards to compare.

    Tiles are processed in batches to keep each shuffle about the size of a sliding-window shuffle.
    """
    num_shuffle_rows = shards_df.agg(F.sum("partners")).first()[0] or 0
    num_batches = math.ceil(
        num_shuffle_rows / max(num_vectors * search.passes_at_once, 1)
    )
    tile_keys = {
        "low": F.least("share", "partner"),
        "high": F.greatest("share", "partner"),
    }

    edge_dfs = []
    for batch_index in range(num_batches):
        # A tile's batch is derived from the sum of its shard IDs, so both shards land in the same batch.
        first_partner = F.pmod(
            batch_index - F.col("share") - F.hash(*_BUCKET_KEYS), F.lit(num_batches)
        )
        partner = F.explode(
            F.sequence(first_partner, F.col("partners") - 1, F.lit(num_batches))
        )
        tiles_df = shards_df.filter(first_partner < F.col("partners")).withColumn(
            "partner", partner
        )
        vectors_df = lookup(
            tiles_df, nodes_df.select("node", "embedding"), ["node"]
        ).withColumns(tile_keys)
        edges_df = map_groups(
            vectors_df,
            [*_BUCKET_KEYS, *tile_keys],
            partial(_find_tile_edges, search),
            EDGES_DDL,
        )
        edge_dfs.append(checkpoint_to_scratch(edges_df, scratch))
    return [edges_df for edges_df in edge_dfs if not edges_df.isEmpty()]


def _count_linked_rows(
    members_df: DataFrame, search: ProjectionSearch, scratch: ScratchDirectory
) -> DataFrame:
    """Count the rows linked to each node within its component, including the node's own rows."""
    mean = Summarizer.mean(array_to_vector(F.col("embedding").cast("array<double>")))
    centroids_df = members_df.groupBy("root").agg(vector_to_array(mean).alias("centre"))
    with_centroid_df = salted_join(members_df, centroids_df, ["root"])
    inputs = {name: F.col(name) for name in ("embedding", "centre")}
    flagged_df = with_computed_columns(
        with_centroid_df, inputs, partial(_flag_core_vectors, search), "core boolean"
    )
    flagged_df = checkpoint_to_scratch(
        flagged_df.select("node", "root", "copies", "embedding", "core"), scratch
    )

    component_stats_df = flagged_df.groupBy("root").agg(
        F.expr("sum(IF(core, copies, 0)) AS core_rows"),
        F.expr(f"ceil(count_if(NOT core) / {search.block_rows}) AS row_tiles"),
        F.expr(f"ceil(count(*) / {search.block_rows}) AS column_tiles"),
    )
    with_stats_df = salted_join(flagged_df, component_stats_df, ["root"])
    core_counts_df = with_stats_df.filter("core").selectExpr(
        "node", "core_rows AS linked_rows"
    )

    passthrough_cols = ("node", "root", "copies", "embedding", "core")
    tile_rows_df = with_stats_df.filter("NOT core").selectExpr(
        *passthrough_cols,
        "true AS is_row",
        "pmod(xxhash64(node), row_tiles) AS row_tile",
        "explode(sequence(0, column_tiles - 1)) AS column_tile",
    )
    tile_columns_df = with_stats_df.filter("row_tiles > 0").selectExpr(
        *passthrough_cols,
        "false AS is_row",
        "explode(sequence(0, row_tiles - 1)) AS row_tile",
        "pmod(xxhash64(node), column_tiles) AS column_tile",
    )
    tile_counts_df = map_groups(
        tile_rows_df.unionByName(tile_columns_df),
        ["root", "row_tile", "column_tile"],
        partial(_count_tile_edges, search),
        "node long, linked_rows long",
    )
    counts_df = core_counts_df.unionByName(tile_counts_df)
    return counts_df.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, prescaling to avoid over- or underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> list[np.ndarray]:
    dims = pc.list_value_length(vectors).to_numpy()
    return [np.flatnonzero(dims == dim) for dim in np.unique(dims)]


def _compute_signatures(passes: int, seed: int, batch: pa.RecordBatch) -> Columns:
    signatures = np.zeros((len(batch), passes), np.int64)
    for indices in _group_by_dimension(batch["embedding"]):
        unit_vectors = _normalize_vectors(batch["embedding"].take(indices))
        rng = np.random.default_rng(seed)
        for pass_index in range(passes):
            signs = unit_vectors @ rng.standard_normal((unit_vectors.shape[1], 64)) > 0
            signatures[indices, pass_index] = (
                np.packbits(signs, axis=1).view(">i8").ravel()
            )
    return {"signatures": matrix_to_list_array(signatures)}


def _compare_block(search: ProjectionSearch, block: pa.Table) -> Columns:
    block = block.sort_by("place")
    window = search.window
    unit_vectors = _normalize_vectors(block["embedding"])
    nodes = block["node"].to_numpy()
    pairs = []
    for start in range(0, len(unit_vectors), window):
        candidates = unit_vectors[start : start + 2 * window]
        is_similar = candidates[:window] @ candidates.T >= search.threshold
        pairs.append(np.argwhere(np.tril(np.triu(is_similar, 1), window)) + start)
    return contract_to_stars(*nodes[np.concatenate(pairs).T])


def _find_tile_edges(search: ProjectionSearch, tile: pa.Table) -> Columns:
    """Find edges between component roots by comparing two shards, or one shard with itself."""
    unit_vectors = _normalize_vectors(tile["embedding"])
    roots = tile["root"].to_numpy()
    low_mask, high_mask = (
        tile["share"].to_numpy() == tile[side].to_numpy() for side in ("low", "high")
    )
    is_similar = unit_vectors[low_mask] @ unit_vectors[high_mask].T >= search.threshold
    rows, columns = np.nonzero(is_similar & (roots[low_mask, None] != roots[high_mask]))
    return contract_to_stars(roots[low_mask][rows], roots[high_mask][columns])


def _flag_core_vectors(search: ProjectionSearch, batch: pa.RecordBatch) -> Columns:
    cosines = np.zeros(len(batch))
    for indices in _group_by_dimension(batch["embedding"]):
        vectors, centroids = (
            _normalize_vectors(column.take(indices)) for column in batch.columns
        )
        cosines[indices] = (vectors * centroids).sum(axis=1)
    # The epsilon defers cases within floating-point error of the boundary to the tiled comparison.
    return {"core": cosines >= math.cos(math.acos(search.threshold) / 2) + 1e-9}


def _count_tile_edges(search: ProjectionSearch, tile: pa.Table) -> Columns:
    """Count the linked rows per node in one tile of the similarity matrix.

    Tile rows are non-core vectors. For core vectors in the columns, links to them are counted only here.
    """
    rows = tile.filter(tile["is_row"])
    columns = tile.filter(pc.invert(tile["is_row"]))
    if not len(rows) or not len(columns):
        return {"node": [], "linked_rows": []}
    is_similar = (
        _normalize_vectors(rows["embedding"])
        @ _normalize_vectors(columns["embedding"]).T
        >= search.threshold
    )
    row_link_counts = is_similar @ columns["copies"].to_numpy()
    column_link_counts = (
        rows["copies"].to_numpy() @ is_similar * columns["core"].to_numpy()
    )
    nodes = np.concatenate([rows["node"].to_numpy(), columns["node"].to_numpy()])
    return {
        "node": nodes,
        "linked_rows": np.concatenate([row_link_counts, column_link_counts]),
    }
