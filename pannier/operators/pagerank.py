"""Weighted PageRank by block Jacobi iteration. Scores and edges stay on the executors.

Nodes are hash-partitioned into blocks of bounded size. Each iteration propagates scores along inter-block edges, then
solves each block locally. This needs no more iterations than power iteration, and far fewer when there are few blocks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64, zeroifnull

from pannier.frames import union_all
from pannier.operators.lookup import lookup
from pannier.session import get_shuffle_partitions
from pannier.workspace import materialize, materialize_and_count

ROWS_PER_TASK = 1_000_000

# Below this tolerance, floating-point rounding could prevent convergence.
MIN_TOLERANCE = 1e-13

_STATE_SCHEMA = "node BIGINT, chunks BIGINT, visits DOUBLE, change DOUBLE"


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each integer ``node`` with its ``out_weight`` and PageRank ``score``.

    ``edges`` has a ``source`` and a ``target``, both in ``nodes``, and a positive ``weight``. With probability
    ``damping`` the random walk follows an outgoing edge, chosen by weight; otherwise, or from a dangling node, it
    teleports to a random node. The total (L1) error of the scores is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance * (1 - damping) < MIN_TOLERANCE:
        raise ValueError(
            "The damping must be below 1, and the tolerance within reach of double precision."
        )
    edges, edge_count = materialize_and_count(edges)
    outgoing = union_all(
        [nodes.select("node"), edges.selectExpr("source AS node", "weight")]
    ).groupBy("node")
    # Salt high-degree sources: split their edges into chunks and replicate the source's score to each chunk.
    num_chunks = (floor(count("weight") / rows_per_task) + 1).alias("chunks")
    nodes, node_count = materialize_and_count(
        outgoing.agg(zeroifnull(F.sum("weight")).alias("out_weight"), num_chunks)
    )

    num_blocks = (node_count + edge_count) // rows_per_task + 1
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    transitions = lookup(
        edges, nodes.withColumnRenamed("node", "source"), "source", "inner"
    ).select(
        col("source").cast("long"),
        col("target").cast("long"),
        (damping * col("weight") / col("out_weight")).alias("chance"),
        pmod(xxhash64("target"), "chunks").alias("chunk"),
    )
    transitions = transitions.withColumn("block", _block_id("target", num_blocks))
    is_intra_block = _block_id("source", num_blocks) == col("block")
    intra_edges = (
        transitions.where(is_intra_block).repartition(num_partitions, "block").persist()
    )
    inter_edges = (
        transitions.where(~is_intra_block)
        .repartition(num_partitions, "source", "chunk")
        .persist()
    )

    # Teleportation is uniform, so it counts as one visit per node, and visits are normalized at the end. Each iteration
    # shrinks the error by at least the damping factor, so a small delta guarantees a small error.
    convergence_threshold = tolerance * (1 - damping) / 4
    state = nodes.selectExpr("bigint(node)", "chunks", "1D AS visits")
    delta = math.inf
    total_visits = 1.0
    try:
        while node_count and delta > convergence_threshold * total_visits:
            metrics = Observation()
            next_state = _run_iteration(
                state, intra_edges, inter_edges, num_blocks, convergence_threshold / 4
            )
            state = materialize(
                next_state.observe(
                    metrics,
                    F.sum("change").alias("change"),
                    F.sum("visits").alias("total"),
                )
            )
            delta, total_visits = metrics.get["change"], metrics.get["total"]
    finally:
        intra_edges.unpersist()
        inter_edges.unpersist()
    return nodes.drop("chunks").join(
        state.select("node", (col("visits") / total_visits).alias("score")), "node"
    )


def _run_iteration(
    state: DataFrame,
    intra_edges: DataFrame,
    inter_edges: DataFrame,
    num_blocks: int,
    tolerance: float,
) -> DataFrame:
    """Run one block Jacobi iteration and return each node's updated ``visits`` and their absolute ``change``."""
    salted_scores = state.selectExpr(
        "node AS source", "visits", "explode(sequence(0L, chunks - 1)) AS chunk"
    )
    contributions = inter_edges.join(
        salted_scores.hint("shuffle_hash"), ["source", "chunk"]
    )
    teleports = state.withColumn("inflow", lit(1.0))
    node_inflows = (
        union_all(
            [
                teleports,
                contributions.selectExpr("target AS node", "chance * visits AS inflow"),
            ]
        )
        .groupBy("node")
        .agg(
            F.max("chunks").alias("chunks"),
            F.max("visits").alias("visits"),
            F.sum("inflow").alias("inflow"),
        )
        .withColumn("block", _block_id("node", num_blocks))
    )

    def solve_block(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        source_idx, target_idx = (
            np.searchsorted(nodes["node"], edges[endpoint])
            for endpoint in ("source", "target")
        )
        probability = edges["chance"].to_numpy()
        inflow = nodes["inflow"].to_numpy()
        initial_visits = nodes["visits"].to_numpy()
        visits, prev_visits = initial_visits, np.inf
        while np.abs(visits - prev_visits).sum() > tolerance * visits.sum():
            visits, prev_visits = (
                inflow
                + np.bincount(
                    target_idx, probability * visits[source_idx], len(inflow)
                ),
                visits,
            )
        delta = np.abs(visits - initial_visits)
        return pa.table(
            {
                "node": nodes["node"],
                "chunks": nodes["chunks"],
                "visits": visits,
                "change": delta,
            }
        )

    return (
        node_inflows.groupBy("block")
        .cogroup(intra_edges.groupBy("block"))
        .applyInArrow(solve_block, _STATE_SCHEMA)
    )


def _block_id(node_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(node_col), lit(num_blocks))
