"""Brute-force reference implementations of the graph algorithms."""

import numpy as np


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency, labels = {}, {}
    for a, b in edges:
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def cell_clusters(cells) -> dict:
    """Map each (y, x) cell to the smallest cell in its 8-connected cluster."""
    offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return components(
        ((y, x), (y + dy, x + dx))
        for y, x in cells
        for dy, dx in offsets
        if (y + dy, x + dx) in cells
    )


def exact_pagerank(nodes, edges, damping=0.85) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes))),
            strict=True,
        )
    )
