"""Test projection-based similarity search against brute-force pairwise cosine similarity."""

import numpy as np

from starloom.llm.embeddings import ProjectionSearch, group_similar_embeddings
from starloom.llm.grouping import resolve_roots
from starloom.storage.scratch import ScratchDirectory
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, connected_components, make_df

VECTORS_DDL = "vec_id long, embedding array<double>"


def reference_duplicate_groups(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = connected_components(
        range(len(matrix)), np.argwhere(is_similar).tolist()
    )
    return [
        (i, int(is_similar[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


def rotate_vectors(rng, vectors, similarity):
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return similarity * unit_vectors + (1 - similarity**2) ** 0.5 * orthogonal


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((200, 32))
    tight_cluster = rotate_vectors(rng, np.tile(base_vectors[0], (150, 1)), 0.999)
    loose_cluster = rotate_vectors(
        rng, np.tile(base_vectors[1], (150, 1)), rng.uniform(0.972, 0.999, (150, 1))
    )
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                tight_cluster,
                loose_cluster,
                loose_cluster[:5],
                np.tile(base_vectors[2], (80, 1)),
            ]
        )
    )
    search = ProjectionSearch(window=16, block_rows=64, recall=0.999, passes_at_once=10)
    result_df = group_similar_embeddings(
        make_df(spark, list(enumerate(matrix.tolist())), VECTORS_DDL), search
    )
    assert_same_rows(result_df, reference_duplicate_groups(matrix))


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((3000, 64))
    above_threshold = rotate_vectors(rng, base_vectors[:2000], 0.9501)
    below_threshold = rotate_vectors(rng, base_vectors[2000:], 0.9499)
    matrix = np.vstack([base_vectors, above_threshold, below_threshold])
    vectors_df = make_df(spark, list(enumerate(matrix.tolist())), VECTORS_DDL)
    rows_by_id = collect_by_id(
        group_similar_embeddings(vectors_df, count_links=False), "vec_id"
    )
    assert (
        np.mean([rows_by_id[3000 + i].component_id == i for i in range(2000)]) >= 0.98
    )
    assert all(rows_by_id[i].kept for i in [*range(3000), *range(5000, 6000)])


def test_finds_pairs_in_dense_region_much_larger_than_window(spark):
    rng = np.random.default_rng(2)
    dense_region = rotate_vectors(
        rng, np.tile(rng.standard_normal(128), (2000, 1)), 0.95
    )
    tight_cluster = rotate_vectors(rng, np.tile(dense_region[-1], (300, 1)), 0.999)
    matrix = np.vstack(
        [dense_region, rotate_vectors(rng, dense_region[:500], 0.955), tight_cluster]
    )
    search = ProjectionSearch(
        window=4, block_rows=256, recall=0.9999, passes_at_once=20
    )
    result_df = group_similar_embeddings(
        make_df(spark, list(enumerate(matrix.tolist())), VECTORS_DDL), search
    )
    assert_same_rows(result_df, reference_duplicate_groups(matrix))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e200, 2e200]),
        (21, [1.0, 2.0, 0.0]),
    ]
    vectors_df = make_df(
        spark, [(*row, 1, 2) for row in rows], f"{VECTORS_DDL}, node int, kept int"
    )
    expected = [(i, 0, i, True) for i in [*range(12), 21]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert_same_rows(group_similar_embeddings(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_df(spark, [], VECTORS_DDL)).collect() == []


def test_resolves_connected_components_across_tasks(spark):
    edges_df = make_df(
        spark, [(n, n + 1) for n in range(40) if n != 19], "a long, b long"
    )
    with ScratchDirectory(spark) as scratch:
        expected = [(n, 0 if n < 20 else 20) for n in range(41) if n not in (0, 20)]
        assert_same_rows(resolve_roots(edges_df, scratch, per_task=15), expected)
