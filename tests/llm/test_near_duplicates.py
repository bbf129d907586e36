"""Tests that signatures give unbiased weighted Jaccard estimates and clusters match brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from pannier.frames import create_small_df
from pannier.llm import near_duplicates
from pannier.llm.bagminhash import compute_signatures
from pannier.llm.components import find_connected_components
from pannier.llm.id_filter import might_contain_id
from pannier.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from pannier.operators import skew
from pannier.session import settings
from pannier.workspace import materialize
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.llm.graphs import connected_components
from tests.support import physical_plan


def signed(weights, signature_size):
    bag_indices, element_indices = np.nonzero(weights)
    hashes = np.random.default_rng(0).integers(
        2**64, size=len(weights[0]), dtype=np.uint64
    )
    return compute_signatures(
        bag_indices,
        hashes[element_indices],
        np.array(weights)[bag_indices, element_indices],
        len(weights),
        signature_size,
    )


def brute_force_classes(texts):
    tokenized = [text.lower().split() for text in texts]
    bags = [
        Counter(tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)))
        for tokens in tokenized
    ]
    overlaps = {
        (a, b): (bags[a] & bags[b]).total()
        for a, b in combinations(range(len(bags)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (bags[a].total() + bags[b].total() - n)
    ]
    return connected_components(range(len(texts)), edges)


def compute_duplicate_classes(spark, texts, config=SimilarityConfig()):
    rows = cluster_near_duplicates(documents(spark, enumerate(texts)), config).collect()
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.class_id) for row in rows
    )
    return {row.doc_id: row.class_id for row in rows}


def shuffled_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def run_tiled_comparison(spark, texts, buckets, **config_kwargs):
    """Compare one family's ``buckets``, starting from singleton clusters. Return cluster labels and text counts per tile."""
    tile_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    class CountingConfig(SimilarityConfig):
        def sets(self, texts):
            tile_sizes.add([len(texts)])
            return SimilarityConfig.sets(self, texts)

    rows = [
        (0, bucket, n, 96, n, n == max(ids))
        for bucket, ids in enumerate(buckets)
        for n in ids
    ]
    schema = "family BIGINT, bucket BIGINT, doc_id BIGINT, size BIGINT, class_id BIGINT, major BOOLEAN"
    members = create_small_df(spark, rows, schema)
    docs = documents(spark, texts)
    edges = near_duplicates._find_cross_cluster_edges(
        members, docs, CountingConfig(**config_kwargs)
    ).collect()
    return connected_components({row[2] for row in rows}, edges), tile_sizes.value


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames passed to ``materialize``, with their original query plans."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    return captured_dfs


@pytest.mark.parametrize(
    "weights",
    [
        [[1, 1, 0], [0, 1, 1]],
        [[3], [7]],
        [[5, 2, 0, 13], [6, 2, 1, 11]],
        [[10**6, 1], [700_001, 9]],
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(weights):
    first, second = signed(weights, 20_000)
    assert (first == second).mean() == pytest.approx(
        np.min(weights, 0).sum() / np.max(weights, 0).sum(), abs=0.012
    )


def test_union_signature_is_elementwise_minimum_regardless_of_batch():
    weights = np.random.default_rng(1).integers(0, 40, (2, 25))
    batch_signatures = signed([*weights, [0] * 25, [1] + [0] * 24], 125)
    assert (
        batch_signatures[:2].min(axis=0) == signed([weights.max(axis=0)], 125)[0]
    ).all()
    assert (
        np.isinf(batch_signatures[2]).all() and np.isfinite(batch_signatures[3]).all()
    )


def test_threshold_is_exact_and_repeated_shingles_are_counted(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    phrase = words(rng, 10)
    texts = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        phrase * 10,
        phrase * 9,
        phrase * 3,
        [word.upper() for word in at_threshold],
    ]
    assert compute_duplicate_classes(spark, list(map(" ".join, texts))) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
        7: 0,
    }


@pytest.mark.parametrize(
    "block_shingles",
    [SimilarityConfig.block_shingles, 4000],
    ids=["whole buckets", "tiled buckets"],
)
def test_dense_clusters_chains_and_shared_passage_match_brute_force(
    spark, block_shingles
):
    rng = random.Random(2)
    template = words(rng, 150)
    chain = words(rng, 300)
    passage = words(rng, 70)
    texts = [
        [*template[:n], "changed", *template[n + 1 :]] for n in range(0, 150, 3)
    ] + [template] * 20
    texts += [chain[start : start + 100] for start in range(0, 200, 8)]
    texts_with_passage = [passage + words(rng, rng.randint(3, 40)) for _ in range(70)]
    texts += (
        texts_with_passage
        + [text[:-1] for text in texts_with_passage[:20]]
        + [words(rng, rng.randint(1, 50)) for _ in range(20)]
    )
    texts = rng.sample(list(map(" ".join, texts)), len(texts))
    assert compute_duplicate_classes(
        spark, texts, SimilarityConfig(block_shingles=block_shingles)
    ) == brute_force_classes(texts)


def test_lsh_bands_are_shuffled_once(spark, no_broadcasts, steps):
    tokens = words(random.Random(4), 100)
    assert compute_duplicate_classes(
        spark, [" ".join(tokens), " ".join(tokens[1:]), "other"]
    ) == {0: 0, 1: 0, 2: 2}
    assert [
        len(shuffled_columns(df))
        for df in steps
        if "explode(bands" in physical_plan(df)
    ] == [1]


def test_hot_bucket_is_split_across_partitions(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(skew, "CENSUS_FRACTION", 1.0)
    banded_docs = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS doc_id", "9L AS size", "array(-1, id DIV 2) AS bands"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        candidates = near_duplicates._find_bucket_candidates(banded_docs)
        rows = candidates.selectExpr(
            "doc_id", "bucket", "leader", "spark_partition_id() AS task"
        ).collect()
    expected = [(n, -1, 0) for n in range(1, 4000)] + [
        (n, n // 2, n - 1) for n in range(1, 4000, 2)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert max(Counter(row.task for row in rows).values()) <= 500


def test_text_is_shuffled_once_by_id_and_once_for_verification(
    spark, no_broadcasts, steps
):
    tokens = words(random.Random(4), 100)
    assert compute_duplicate_classes(
        spark, [" ".join(tokens), " ".join(tokens[1:]), "other"]
    ) == {0: 0, 1: 0, 2: 2}
    assert (
        sum("text" in columns for df in steps for columns in shuffled_columns(df)) == 2
    )


def test_texts_sharing_many_buckets_are_compared_in_one_tile(spark):
    texts_read = spark.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def sets(self, texts):
            texts_read.add(len(texts))
            return SimilarityConfig.sets(self, texts)

    tokens = words(random.Random(6), 300)
    texts = [
        " ".join([*tokens[:n], "changed", *tokens[n + 1 :]]) for n in (50, 150, 250)
    ]
    assert compute_duplicate_classes(spark, texts, CountingConfig(threshold=0.99)) == {
        0: 0,
        1: 1,
        2: 2,
    }
    # At most three (candidate, bucket leader) pairs, plus one tile with the two candidates.
    assert 0 < texts_read.value <= 3 * 2 + 2


def test_family_tile_only_links_members_sharing_a_bucket(spark):
    rng = random.Random(7)
    unrelated_tokens = words(rng, 100)
    tokens = words(rng, 100)
    docs = documents(
        spark,
        enumerate(map(" ".join, [unrelated_tokens, tokens, tokens[1:], tokens[2:]])),
    )
    rows = [
        (0, bucket, n, 96, n, n == 0)
        for bucket, ids in {10: (0, 1, 2), 11: (0, 3)}.items()
        for n in ids
    ]
    schema = "family BIGINT, bucket BIGINT, doc_id BIGINT, size BIGINT, class_id BIGINT, major BOOLEAN"
    edges = near_duplicates._find_cross_cluster_edges(
        create_small_df(spark, rows, schema), docs, SimilarityConfig()
    )
    assert edges.collect() == [(2, 1)]


def test_multi_block_family_is_not_replicated_per_bucket(spark, no_broadcasts):
    rng = random.Random(8)
    texts = list(
        enumerate(
            " ".join(tokens[offset:])
            for tokens in [words(rng, 100) for _ in range(20)]
            for offset in (0, 1)
        )
    )
    buckets = [rng.sample(range(40), 12) for _ in range(60)]
    clusters, tile_sizes = run_tiled_comparison(
        spark, texts, buckets, block_shingles=6000
    )
    duplicate_pairs = [
        (n, n + 1)
        for n in range(0, 40, 2)
        if any({n, n + 1} <= set(ids) for ids in buckets)
    ]
    assert duplicate_pairs and clusters == connected_components(
        range(40), duplicate_pairs
    )
    assert sum(tile_sizes) <= 4 * 40 and max(tile_sizes) < 40


def test_family_with_low_bucket_overlap_avoids_all_pairs_comparison(spark):
    rng = random.Random(9)
    texts = [(n, " ".join(words(rng, 100))) for n in range(60)]
    clusters, tile_sizes = run_tiled_comparison(
        spark, texts, [(n, n + 1) for n in range(59)], block_shingles=1000
    )
    assert clusters == {n: n for n in range(60)} and sum(tile_sizes) <= 2 * 59


def test_multi_block_family_handles_null_texts_and_duplicate_ids(spark):
    rng = random.Random(10)
    first, second = words(rng, 100), words(rng, 100)
    rows = [
        (0, first),
        (1, first[1:]),
        (1, second),
        (2, second[1:]),
        (None, first),
        (3, []),
    ]
    rows += [(n, words(rng, 100)) for n in range(5, 20)]
    texts = [(doc_id, " ".join(tokens)) for doc_id, tokens in rows] * 2 + [(4, None)]
    clusters, _ = run_tiled_comparison(
        spark, texts, [range(n) for n in range(10, 21)], block_shingles=7100
    )
    assert clusters == {n: n for n in range(20)} | {1: 0, 2: 0}


def test_verifies_every_text_of_duplicate_rows_and_ids(spark, no_broadcasts):
    rng = random.Random(5)
    first, second = words(rng, 100), words(rng, 100)
    rows = [
        (1, first),
        (2, first[1:]),
        (2, second),
        (3, second[1:]),
        (None, second[2:]),
        (4, first[:60]),
    ] * 3
    docs = documents(
        spark,
        [(doc_id, " ".join(tokens)) for doc_id, tokens in rows] + [(5, None), (6, "")],
    )
    clusters = cluster_near_duplicates(docs).select("doc_id", "class_id").collect()
    assert Counter(map(tuple, clusters)) == Counter(
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (None, None)]
    )


def test_edge_case_rows_get_expected_clusters(spark, no_broadcasts):
    rows = cluster_near_duplicates(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).collect()
    expected = {doc_id: doc_id for doc_id, _ in edge_case_rows()} | {1: 0, 2: 0, 7: 6}
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )


def test_id_with_multiple_texts_merges_their_clusters(spark):
    rows = [
        (1, "one"),
        (2, "two"),
        (3, "one"),
        (3, "two"),
        (4, "two"),
        (5, "five"),
        (None, "one"),
        (None, "five"),
    ]
    clusters = (
        cluster_near_duplicates(documents(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert dict(clusters) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, None: None}


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    known_ids = spark.range(0, 20_000, 10).toDF("doc_id")
    matched_ids = {
        row.id
        for row in spark.range(20_000)
        .where(might_contain_id("id", known_ids))
        .collect()
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2500


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [0, 3, 4, 5, 6, None, None, -(2**63), 2**63 - 1]
    )
    assert_input_columns_preserved(rows)


def test_empty_input_returns_no_clusters(spark):
    assert compute_duplicate_classes(spark, []) == {}


@pytest.mark.parametrize(("tasks", "links_per_block"), [(1, 1000), (4, 1000), (2, 1)])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, tasks, links_per_block
):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(-20, 40), 2)) for _ in range(30)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        labels = find_connected_components(
            create_small_df(spark, edges, "a BIGINT, b BIGINT").repartition(tasks),
            links_per_block,
        )
    assert sorted(labels.collect()) == sorted(
        connected_components(set(sum(edges, ())), edges).items()
    )
