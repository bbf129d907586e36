"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from pannier.llm.components import find_connected_components
from pannier.llm.vector_shard import Vectors, VectorSearchConfig, VectorShard
from pannier.operators.lookup import lookup
from pannier.workspace import materialize

NODE_COLUMNS = "dimensions INT, shards BIGINT, shard BIGINT, node BIGINT, copies BIGINT, vector ARRAY<DOUBLE>"
INDEX_SCHEMA = f"{NODE_COLUMNS}, place BIGINT, patch BIGINT, neighbours ARRAY<INT>"
SEARCH_RESULT_SCHEMA = (
    "node BIGINT, links BIGINT, partners ARRAY<BIGINT>, recall DOUBLE"
)


def cluster_embedding_duplicates(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity meets the search threshold.

    Identical vectors are deduplicated into one node, nodes are hash-partitioned into shards, and each shard is
    indexed. Every shard is queried with its own vectors and those of all earlier shards. Links are symmetric, so this
    covers each pair once. Each task checks the recall of its beam width (see ``VectorShard``) and emits link counts
    plus just enough edges to preserve connectivity, so a large near-duplicate cluster is never expanded into pairs.

    Returns one row per ``vec_id``, with ``n_links`` (links to other vectors), ``component_id`` (the smallest id in
    its connected component), ``kept`` (whether it has that id) and ``audited_recall`` (the minimum recall of the
    searches that found a link for it, or null if none did).

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked. Nor are vectors of
    different dimensions. If an id has several valid vectors, the maximum is used. Rows with a null id are excluded
    from the search and returned as one kept row with a null component. Other columns are ignored.
    """
    vectors = materialize(_deduplicate_by_id(embeddings))
    by_vector = vectors.where("vector IS NOT NULL").groupBy("digest", "vector")
    nodes = materialize(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    index = materialize(_build_shard_indexes(_assign_shards(nodes, search), search))

    targets = index.selectExpr(
        "*", "shard AS target", "explode(sequence(0L, shard)) AS source"
    )
    sources = index.selectExpr(
        "*", "shard AS source", "explode(sequence(shard, shards - 1)) AS target"
    )
    sources = sources.select(
        [col(name).alias(name) for name in sources.columns if name != "neighbours"]
    )
    group_keys = "dimensions", "source", "target"
    shard_pairs = targets.groupBy(*group_keys).cogroup(sources.groupBy(*group_keys))
    matches = materialize(
        shard_pairs.applyInArrow(partial(_search_shard, search), SEARCH_RESULT_SCHEMA)
    )

    components = find_connected_components(
        matches.selectExpr("node AS a", "explode(partners) AS b")
    )
    link_stats = matches.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    node_results = materialize(
        nodes.drop("vector")
        .join(link_stats, "node", "left")
        .join(components, "node", "left")
    )
    return lookup(
        vectors.select("vec_id", "digest"), node_results, "digest"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "coalesce(component, node, vec_id) <=> vec_id AS kept",
        "audited_recall",
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite & exists(vector, lambda value: value != 0) & col("vec_id").isNotNull()
    )
    by_id = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = by_id.agg(F.max(when(is_valid, vector)).alias("vector"))
    return deduplicated.withColumn(
        "digest", concat_ws(":", xxhash64("vector"), xxhash64(lit(1), "vector"))
    )


def _assign_shards(nodes: DataFrame, search: VectorSearchConfig) -> DataFrame:
    """Hash-partition nodes into shards, with a separate set of shards for each dimensionality."""
    nodes = nodes.withColumn("dimensions", size("vector"))
    node_bytes = 8 * col("dimensions") + 8 * search.degree
    num_shards = greatest(
        ceil(count("*") * node_bytes / search.shard_bytes), lit(search.min_shards)
    )
    with_counts = lookup(
        nodes,
        materialize(nodes.groupBy("dimensions").agg(num_shards.alias("shards"))),
        "dimensions",
    )
    shard = pmod(xxhash64("digest"), col("shards")).alias("shard")
    return with_counts.select("dimensions", "shards", shard, "node", "copies", "vector")


def _build_shard_indexes(
    sharded_nodes: DataFrame, search: VectorSearchConfig
) -> DataFrame:
    """Index each shard, adding each node's position (``place``), ``patch`` and ``neighbours`` (layers concatenated)."""

    def index_shard(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node").take(
            np.random.default_rng(0).permutation(len(nodes))
        )
        shard = VectorShard.build(_extract_vectors(nodes), search)
        layers = shard.graph.layers
        neighbours = [
            np.concatenate([layer[n] for layer in layers if n < len(layer)])
            for n in range(len(nodes))
        ]
        index_columns = {
            "place": np.arange(len(nodes)),
            "patch": shard.patches,
            "neighbours": neighbours,
        }
        return pa.table(
            dict(zip(nodes.column_names, nodes.columns, strict=True)) | index_columns
        )

    return sharded_nodes.groupBy("dimensions", "shard").applyInArrow(
        index_shard, INDEX_SCHEMA
    )


def _load_shard(search: VectorSearchConfig, nodes: pa.Table) -> VectorShard:
    neighbours = nodes["neighbours"].combine_chunks()
    width = 2 * search.degree
    rows = neighbours.flatten().to_numpy().reshape(-1, width)
    layer_counts = neighbours.value_lengths().to_numpy() // width
    offsets = np.cumsum(layer_counts) - layer_counts
    layers = [
        rows[offsets[layer_counts > level] + level] for level in range(layer_counts[0])
    ]
    return VectorShard(
        _extract_vectors(nodes), layers, nodes["patch"].to_numpy(), search
    )


def _search_shard(
    search: VectorSearchConfig, target: pa.Table, source: pa.Table
) -> pa.Table:
    """Query the ``target`` shard with the ``source`` vectors, counting each link at both endpoints."""
    if not len(target) or not len(source):
        return _build_search_results(
            np.zeros(0, np.int64), np.zeros(0, np.int64), {}, 1.0
        )
    target, source = target.sort_by("place"), source.sort_by("place")
    shard = _load_shard(search, target)
    is_same_shard = target["source"][0] == target["target"][0]
    queries = shard.vectors if is_same_shard else _extract_vectors(source)
    beam, recall = shard.audited_beam(queries)

    nodes, copies = (
        np.concatenate([target[name], source[name]]) for name in ("node", "copies")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    adjacency = {}
    query_offset = len(target)
    for rows, members, is_linked in shard.links(queries, beam):
        is_linked = (
            is_linked & (members < rows[:, None]) if is_same_shard else is_linked
        )
        link_counts[query_offset + rows] += is_linked @ copies[members]
        link_counts[members] += copies[query_offset + rows] @ is_linked
        # A patch is already connected by verified links, so one edge to its first vector replaces all edges into it.
        patch = shard.patches[members[0]]
        in_patch = shard.patches[rows] == patch if is_same_shard else False
        for row in rows[is_linked.any(axis=1) | in_patch]:
            adjacency.setdefault(query_offset + row, set()).add(nodes[patch])
    return _build_search_results(nodes, link_counts, adjacency, recall)


def _build_search_results(
    nodes: np.ndarray,
    link_counts: np.ndarray,
    adjacency: dict[int, set[int]],
    recall: float,
) -> pa.Table:
    rows = np.union1d(np.flatnonzero(link_counts), np.fromiter(adjacency, np.int64))
    adjacency_lists = pa.array(
        [list(adjacency.get(row, ())) for row in rows], pa.list_(pa.int64())
    )
    recalls = np.full(len(rows), recall)
    return pa.table(
        {
            "node": nodes[rows],
            "links": link_counts[rows],
            "partners": adjacency_lists,
            "recall": recalls,
        }
    )


def _extract_vectors(nodes: pa.Table) -> Vectors:
    return Vectors(
        nodes["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
