"""Tests for HNSW-based embedding deduplication against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from pannier.frames import create_small_df
from pannier.llm.embedding_duplicates import cluster_embedding_duplicates
from pannier.llm.hnsw import Hnsw
from pannier.llm.vector_shard import Vectors, VectorSearchConfig, VectorShard
from tests.llm.graphs import connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def count_dedup_results(embeddings, config=VectorSearchConfig()):
    return Counter(
        map(
            tuple,
            cluster_embedding_duplicates(embeddings, config)
            .drop("audited_recall")
            .collect(),
        )
    )


def test_hnsw_builds_layers_and_finds_nearest_neighbors():
    unit_vectors = Vectors(np.random.default_rng(0).normal(size=(2200, 16))).units()
    graph = Hnsw.build(unit_vectors[:2000], degree=8, beam=32)
    assert [layer.shape for layer in graph.layers] == [
        (2000, 16),
        (250, 16),
        (31, 16),
        (3, 16),
    ]
    actual = graph.search(unit_vectors[2000:], 40)[0]
    expected = np.argsort(-unit_vectors[2000:] @ unit_vectors[:2000].T)[:, :10]
    assert (
        np.mean(
            [
                len(set(approx[:10]) & set(exact))
                for approx, exact in zip(actual, expected, strict=True)
            ]
        )
        > 9.5
    )


def test_beam_width_increases_when_audited_recall_is_low():
    rng = np.random.default_rng(1)
    config = VectorSearchConfig(degree=3, build_beam=8, first_beam=1)
    shard = VectorShard.build(Vectors(rng.normal(size=(1500, 48))), config)
    queries = Vectors(shard.vectors.units() + rng.normal(0, 0.05, (1500, 48)))
    beam_width, recall = shard.audited_beam(queries)
    exact_count = (queries.units() @ shard.vectors.units().T >= 0.9).sum()
    match_counts = {
        width: sum(is_match.sum() for *_, is_match in shard.links(queries, width))
        for width in (1, beam_width)
    }
    assert (
        recall >= 0.95
        and match_counts[1] < 0.5 * exact_count
        and 0.9 * exact_count <= match_counts[beam_width] <= exact_count
    )


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit():
    rng = np.random.default_rng(3)
    isolated = rng.normal(size=(1000, 48))
    dense_cluster = rng.normal(size=48) + rng.normal(0, 0.01, (500, 48))
    config = VectorSearchConfig(degree=4, build_beam=16, first_beam=1)
    shard = VectorShard.build(
        Vectors(rng.permutation(np.vstack([isolated, dense_cluster]))), config
    )
    perturbed = isolated + rng.normal(0, 0.2, isolated.shape)
    beam_width, _ = shard.audited_beam(Vectors(np.vstack([perturbed, dense_cluster])))
    assert sum(
        is_match.sum() for *_, is_match in shard.links(Vectors(perturbed), beam_width)
    ) >= 0.9 * len(perturbed)


def test_dense_clusters_duplicates_chains_and_borderline_pairs_match_brute_force(spark):
    rng = np.random.default_rng(2)
    isolated = rng.normal(size=(900, 24))
    angles = np.arange(0, 3, 0.3)
    dense_cluster = isolated[0] + rng.normal(0, 0.05, (400, 24))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    borderline = isolated[100:200] + rng.normal(0, 0.48, (100, 24))
    duplicates = np.vstack([dense_cluster[:1].repeat(30, 0), 3 * isolated[5:9]])
    vectors = rng.permutation(
        np.vstack([isolated, dense_cluster, duplicates, chain, borderline])
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = Counter(
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in components
    )
    embeddings = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert (
        count_dedup_results(embeddings, VectorSearchConfig(shard_bytes=100_000))
        == expected
    )


def test_invalid_vectors_have_no_matches(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    usable_rows = [(20, [1.0, 0.0])] * 2 + [
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (22, None),
        (23, [1.0] * 3),
    ]
    embeddings = create_small_df(
        spark,
        [*enumerate(invalid_vectors), *usable_rows, (24, [2.0]), (None, [1.0, 0.0])],
        SCHEMA,
    )
    embeddings = embeddings.withColumns(
        {name: lit("mine") for name in ("vector", "node", "shard", "kept", "label")}
    )
    expected = [(n, 0, n, True) for n in [*range(12), 23, 24, None]] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    assert count_dedup_results(embeddings) == Counter(expected)


def test_empty_input_returns_no_components(spark):
    assert not count_dedup_results(create_small_df(spark, [], SCHEMA))
