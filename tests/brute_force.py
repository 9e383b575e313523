"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np


def edit_distance(a, b):
    """Return the Levenshtein distance between `a` and `b`."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def exact_pagerank(nodes, edges, damping=0.85):
    """Compute exact PageRank for (source, target, weight) edges by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))
