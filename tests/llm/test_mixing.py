"""Tests that token budgets respect weights and supply, and each leaf samples the shortest prefix meeting its budget."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from pannier.frames import create_small_df
from pannier.llm.mixing import Mixture, allocate_leaf_budgets, mix_sources
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, domain STRING, lang STRING, source STRING"


def compute_budgets(spark, token_counts, mixture):
    leaves = create_small_df(
        spark,
        [(list(path), n) for path, n in token_counts.items()],
        "path ARRAY<STRING>, supply BIGINT",
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves, mixture).collect()
    }


def brute_force_budgets(token_counts, mixture, budget, parent=()):
    """Allocate the budget recursively by weight, redistributing the excess from children that reach capacity."""
    if parent in token_counts:
        return {parent: budget}
    capacity, allocations = Counter(), {}
    for path, token_count in token_counts.items():
        if path[: len(parent)] == parent:
            capacity[path[: len(parent) + 1]] += token_count * mixture.max_epochs
    weights = {
        child: mixture.weights.get(mixture.levels[len(parent)], {}).get(child[-1], 1)
        for child in capacity
    }
    while unallocated := [child for child in capacity if child not in allocations]:
        tokens_per_weight = (budget - sum(allocations.values())) / sum(
            weights[child] for child in unallocated
        )
        saturated = {
            child: capacity[child]
            for child in unallocated
            if capacity[child] <= tokens_per_weight * weights[child]
        }
        allocations |= saturated or {
            child: tokens_per_weight * weights[child] for child in unallocated
        }
    return {
        k: v
        for child in allocations
        for k, v in brute_force_budgets(
            token_counts, mixture, allocations[child], child
        ).items()
    }


@pytest.mark.parametrize(
    ("sibling_supply", "expected"),
    [(1000, [10, 190, 200]), (100, [10, 100, 290])],
    ids=["a sibling covers the shortage", "the rest goes to the other domain"],
)
def test_shortfall_is_reallocated_to_siblings_before_other_branches(
    spark, sibling_supply, expected
):
    token_counts = {
        ("web", "a"): 10,
        ("web", "b"): sibling_supply,
        ("books", "c"): 1000,
    }
    mixture = Mixture(levels=("domain", "source"), tokens=400, max_epochs=1)
    assert compute_budgets(spark, token_counts, mixture) == dict(
        zip(token_counts, expected, strict=True)
    )


def test_oversized_budget_exhausts_all_but_zero_weight_sources(spark):
    mixture = Mixture({"source": {"b": 0}}, ("source",), tokens=10**15, max_epochs=3)
    assert compute_budgets(spark, {("a",): 7, ("b",): 9, (None,): 1}, mixture) == {
        ("a",): 21,
        ("b",): 0,
        (None,): 3,
    }


def test_samples_are_shortest_seeded_prefixes_meeting_brute_force_budgets(spark):
    rng = random.Random(2)
    paths = [("web", "en", "hot")] * 8 + [
        (d, n, s) for d in ("web", "books") for n in ("en", None) for s in "ab"
    ]
    rows = [(n, "w " * rng.randint(1, 40), *rng.choice(paths)) for n in range(900)] + [
        (900, "w", "news", "fr", "c")
    ]
    weights = {"domain": {"books": 1.5}, "lang": {"en": 3}, "source": {"a": 2}}
    mixture = Mixture(weights, share=1.1, max_epochs=3, seed=5)
    docs = create_small_df(spark, rows, SCHEMA)
    token_counts = Counter()
    for _, text, *path in rows:
        token_counts[tuple(path)] += len(text.split())

    total_budget = round(token_counts.total() * 1.1)
    budgets = compute_budgets(spark, token_counts, mixture)
    assert sum(budgets.values()) == total_budget
    assert budgets == pytest.approx(
        brute_force_budgets(token_counts, mixture, total_budget), abs=1
    )

    docs_by_epoch = docs.withColumn("epoch", expr("explode(sequence(0L, 2L))"))
    expected, sampled_tokens = [], defaultdict(int)
    for row in docs_by_epoch.orderBy(
        "epoch", expr("xxhash64(5, epoch, xxhash64(doc_id, text))")
    ).collect():
        if sampled_tokens[path := (row.domain, row.lang, row.source)] < budgets[path]:
            sampled_tokens[path] += len(row.text.split())
            expected.append((row.doc_id, row.epoch, len(row.text.split())))
    sampled_rows = (
        mix_sources(docs.repartition(5), mixture)
        .select("doc_id", "epoch", "tokens")
        .collect()
    )
    assert sorted(map(tuple, sampled_rows)) == sorted(expected)


def test_non_blank_edge_case_rows_are_sampled_once_per_epoch(spark, no_broadcasts):
    docs = with_clashing_columns(documents(spark, edge_case_rows())).withColumn(
        "source", lit(None).cast("string")
    )
    sampled_rows = mix_sources(docs, Mixture(levels=("source",), share=2)).collect()
    non_blank_rows = [
        (doc_id, text) for doc_id, text in edge_case_rows() if (text or "").strip()
    ]
    assert Counter((row.doc_id, row.text) for row in sampled_rows) == Counter(
        2 * non_blank_rows
    )
    assert_input_columns_preserved(sampled_rows, "tokens", "epoch", "rank")


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(create_small_df(spark, [], SCHEMA), Mixture()).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture(wrong):
    with pytest.raises(ValueError):
        Mixture(**wrong)
