"""Iterative graph algorithms.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, nullif, when

from pannier.frames import union_all
from pannier.operators.lookup import lookup
from pannier.workspace import materialize, materialize_and_count


def trace_roots(parents_df: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``parent`` chain to its root, a node whose parent is null or not itself a node.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the chain leads into a cycle. Uses pointer
    jumping, so chains of length n take log n iterations.
    """
    known_parents_df = parents_df.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    pointers_df = lookup(parents_df, known_parents_df, "parent").select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("target"),
        has_parent.cast("long").alias("steps"),
        (~has_parent).alias("at_root"),
    )
    pointers_df, unresolved_count = materialize_and_count(pointers_df, "NOT at_root")

    while unresolved_count:
        next_hops_df = pointers_df.toDF(
            "target", "next_target", "next_steps", "next_at_root"
        )
        advanced_df = lookup(
            pointers_df.where("NOT at_root"), next_hops_df, "target"
        ).select(
            "node", "next_target", col("steps") + col("next_steps"), "next_at_root"
        )
        previous_count = unresolved_count
        pointers_df, unresolved_count = materialize_and_count(
            pointers_df.where("at_root").union(advanced_df), "NOT at_root"
        )
        # Each iteration resolves part of every unfinished acyclic chain, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break

    return pointers_df.selectExpr(
        "node", "if(at_root, target, NULL) AS root", "if(at_root, steps, NULL) AS depth"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another by an edge (``a``, ``b``) with the minimum node of its ``component``.

    Each iteration attaches every node to its minimum neighbour and contracts the resulting trees. The number of nodes
    that still have an edge at least halves every two iterations, regardless of path length.
    """
    edges_df, edge_count = materialize_and_count(
        _to_undirected_edges(edges_df.select("a", "b"))
    )
    labels_df = edges_df.limit(0).toDF("node", "component")
    while edge_count:
        candidates_df = union_all(
            [
                edges_df.toDF("parent", "node"),
                edges_df.select("a", "a").toDF("parent", "node"),
            ]
        )
        parents_df = candidates_df.groupBy("node").agg(
            nullif(F.min("parent"), col("node")).alias("parent")
        )
        roots_df = trace_roots(materialize(parents_df)).select("node", "root")
        relabelled_df = _replace_with_roots(labels_df, "component", roots_df).where(
            "node <> component"
        )
        labels_df = materialize(
            union_all(
                [
                    relabelled_df,
                    roots_df.toDF("node", "component").where("node <> component"),
                ]
            )
        )
        edges_df, edge_count = materialize_and_count(
            _to_undirected_edges(
                _replace_with_roots(
                    _replace_with_roots(edges_df, "a", roots_df), "b", roots_df
                )
            )
        )
    return union_all(
        [
            labels_df,
            labels_df.select("component")
            .distinct()
            .withColumn("node", col("component")),
        ]
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    with_root_df = lookup(df, roots_df.withColumnRenamed("node", column), column)
    return with_root_df.withColumn(column, coalesce("root", column)).select(*df.columns)
