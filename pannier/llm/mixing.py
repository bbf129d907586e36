"""Sample a training mixture from a tree of domains, languages and sources, using only DataFrame functions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    lag,
    least,
    lit,
    regexp_count,
    shiftright,
    to_json,
    try_element_at,
    xxhash64,
)

from pannier.llm.rows import wrap_rows
from pannier.operators.lookup import lookup
from pannier.workspace import materialize

# Each leaf's cutoff rank is found by radix selection: on the top 8 bits of the rank, then the top 16, then all 64.
# A task therefore sorts only 256 bucket totals, or 1/65,536 of a leaf.
RANK_PREFIX_BITS = (8, 16)


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a training mixture.

    ``levels`` are the columns that form the tree, from the top down. ``weights[level][value]`` is a node's weight
    relative to its siblings; nulls and unlisted values default to 1, and a weight of 0 excludes the whole subtree.
    The budget is ``tokens`` if given, and otherwise ``share`` times the corpus token count. No document is sampled
    more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or not set(self.weights) <= set(self.levels):
            raise ValueError(
                f"Weights must belong to the levels {self.levels}, of which there must be at least one."
            )
        values = [
            self.tokens or 0,
            self.share,
            *(w for level in self.weights.values() for w in level.values()),
        ]
        if not all(0 <= value < math.inf for value in values) or self.max_epochs < 1:
            raise ValueError(
                "Weights and budgets must be finite and not negative, and max_epochs at least 1."
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the 1-based ``depth`` of the ``path`` column."""
        level_weights = self.weights.get(self.levels[depth - 1], {})
        weight_map = create_map(
            *(
                lit(x)
                for value, weight in level_weights.items()
                for x in (value, float(weight))
            )
        )
        return coalesce(
            try_element_at(
                weight_map.cast("map<string,double>"), element_at("path", depth)
            ),
            lit(1.0),
        )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample documents so that each leaf of the tree meets its token budget (see ``allocate_leaf_budgets``).

    Tokens are delimited by ASCII whitespace. Each epoch puts a leaf's documents in a new seeded order, and documents
    are taken in that order, epoch after epoch, until the leaf's budget is reached. Documents are never truncated.

    Returns one row per sample: the input columns, ``tokens``, the 0-based ``epoch``, and the ``rank`` that orders that
    epoch. Input columns with those three names are replaced. Null, empty and blank texts are never sampled. A null
    domain, language or source is treated as a regular node. Rows with the same ``doc_id`` (null or not) and text tie
    in every epoch; each counts towards the budget, and they are sampled together.

    Texts are only joined with their leaf's cutoff rank, so they are not shuffled if the leaf table can be broadcast.
    """
    path = array(*(col("row")[level].cast("string") for level in mixture.levels))
    rows = (
        wrap_rows(docs.where(col("text").rlike(r"\S")), "tokens", "epoch", "rank")
        .withColumns({"path": path, "identity": xxhash64("row.doc_id", "row.text")})
        .withColumn("leaf", to_json("path"))
    )
    token_count = regexp_count("row.text", lit(r"\S+")).cast("long").alias("tokens")
    doc_sizes = materialize(rows.select("path", "leaf", "identity", token_count))

    budgets = allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply")), mixture
    )
    epochs = budgets.selectExpr(
        "to_json(path) AS leaf",
        "budget DIV supply AS full_epochs",
        "budget % supply AS rest",
    )
    epochs = materialize(epochs)
    sampling_plan = materialize(
        epochs.join(_find_cutoff_ranks(doc_sizes, epochs, mixture.seed), "leaf", "left")
    )

    in_partial_epoch = coalesce(
        _sampling_rank(mixture.seed, "full_epochs") <= col("last_rank"), lit(False)
    )
    return (
        lookup(rows, sampling_plan, "leaf", "inner", census=doc_sizes)
        .withColumn("draws", col("full_epochs") + in_partial_epoch.cast("long"))
        .where("draws > 0")
        .select("row", "identity", "draws", token_count)
        .selectExpr("*", "explode(sequence(0L, draws - 1)) AS epoch")
        .select(
            "row.*",
            "tokens",
            "epoch",
            _sampling_rank(mixture.seed, "epoch").alias("rank"),
        )
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an integer token ``budget`` to ``leaves``, given each leaf's ``path`` and available tokens (``supply``).

    From the root down, a node's budget is split among its children in proportion to their weights. Tokens a child
    cannot supply within ``max_epochs`` are reallocated to its siblings, so a shortfall affects other branches only
    when all siblings are exhausted too. The budgets sum to the mixture's total, unless it exceeds the tree's capacity.
    """
    depths = range(1, len(mixture.levels) + 1)
    has_positive_weight = array_min(array(*map(mixture.weight, depths))) > 0
    leaves = materialize(leaves.select("path", "supply"))
    eligible_leaves = leaves.where(has_positive_weight & (col("supply") > 0))

    total_budget = (
        F.round(F.sum("supply") * mixture.share)
        if mixture.tokens is None
        else lit(mixture.tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0)).agg(total_budget.cast("long"))
    for depth in depths:
        capacity = (F.sum("supply") * mixture.max_epochs).alias("capacity")
        nodes = eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": mixture.weight(depth)}
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate sibling budgets by weighted water-filling, capped at capacity and rounded to preserve the total.

    Siblings are sorted by capacity per unit weight. Each yields a candidate level (tokens per unit weight) that assumes
    all earlier siblings are at capacity. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )

    remaining_budget = (
        col("to_share") - F.sum("capacity").over(running_window) + col("capacity")
    )
    allocations = (
        nodes.withColumn(
            "proposal", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact",
            least("capacity", F.max("proposal").over(full_window) * col("weight")),
        )
        .withColumn(
            "reached", F.round(F.sum("exact").over(running_window)).cast("long")
        )
    )
    budget = col("reached") - lag("reached", 1, 0).over(sibling_window)
    return allocations.select("path", least(budget, "capacity").alias("budget"))


def _find_cutoff_ranks(doc_sizes: DataFrame, epochs: DataFrame, seed: int) -> DataFrame:
    """Find the highest rank (``last_rank``) to sample in the final, partial epoch of each ``leaf``."""
    ranked = lookup(doc_sizes, epochs.where("rest > 0"), "leaf", "inner")
    ranked = ranked.select(
        "leaf", "rest", "tokens", _sampling_rank(seed, "full_epochs").alias("rank")
    )
    for bits in RANK_PREFIX_BITS:
        ranked = ranked.withColumn("prefix", shiftright("rank", 64 - bits))
        cutoffs = materialize(
            _find_budget_cutoff(ranked, "prefix").withColumnRenamed("prefix", "last")
        )
        ranked = (
            lookup(ranked.drop("rest"), cutoffs, "leaf", "inner", census=doc_sizes)
            .where("prefix = last")
            .drop("last")
        )
    return _find_budget_cutoff(ranked, "rank").selectExpr("leaf", "rank AS last_rank")


def _find_budget_cutoff(df: DataFrame, bucket_col: str) -> DataFrame:
    """Find the bucket where each leaf's cumulative ``tokens`` reach ``rest``, and the budget (``rest``) left for it."""
    buckets = df.groupBy("leaf", "rest", bucket_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(bucket_col)
    ) - col("tokens")
    return (
        buckets.withColumn("rest", col("rest") - prior_tokens)
        .where("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )


def _sampling_rank(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, "identity")
