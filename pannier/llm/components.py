"""Group verified edges into connected components."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pannier.operators.graph import connected_components
from pannier.operators.lookup import lookup
from pannier.workspace import materialize, materialize_and_count

# Sized so that union-find on one block takes about a second and 100 MB of memory.
EDGES_PER_BLOCK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, given 0-based edge endpoints ``src`` and ``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_root := root[root]) != root).any():
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def find_connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with the smallest node of its ``component``, ignoring self-loops.

    Each task first runs union-find on its own edges, block by block, leaving one row per node per block regardless
    of edge density. Trees that share a node are then merged in a logarithmic number of distributed passes.
    """
    find_roots = partial(_find_roots_by_block, links_per_block)
    forest = materialize(
        edges.select("a", "b")
        .where("a <> b")
        .mapInArrow(find_roots, "node BIGINT, root BIGINT")
    )
    roots = forest.groupBy("node").agg(
        F.min("root").alias("home"), F.max("root").alias("highest")
    )
    roots, num_shared_nodes = materialize_and_count(roots, "highest > home")
    if not num_shared_nodes:
        return roots.selectExpr("node", "home AS component")

    root_edges = forest.join(roots.where("highest > home"), "node").selectExpr(
        "root AS a", "home AS b"
    )
    components = materialize(
        connected_components(root_edges).selectExpr("node AS home", "component")
    )
    return materialize(
        lookup(roots, components, "home").selectExpr(
            "node", "coalesce(component, home) AS component"
        )
    )


def _find_roots_by_block(
    links_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        if (num_edges := num_edges + len(batch)) >= links_per_block:
            yield _find_block_roots(block)
            block, num_edges = [], 0
    if block:
        yield _find_block_roots(block)


def _find_block_roots(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, indices = np.unique(
        np.hstack([np.stack([batch["a"], batch["b"]]) for batch in block]),
        return_inverse=True,
    )
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_component_roots(*indices.reshape(2, -1), len(nodes))],
        }
    )
