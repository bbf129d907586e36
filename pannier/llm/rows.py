"""Helpers for passing input rows through an operator, regardless of column names or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from pannier.workspace import materialize_and_count

# Duplicate rows are numbered in chunks of this size to spread a large group across many tasks.
COPIES_PER_RUN = 1024


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def wrap_rows(docs: DataFrame, *drop_cols: str) -> DataFrame:
    """Nest all columns except ``drop_cols`` in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.drop(*drop_cols).select(struct("*").alias("row"))


def with_row_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Add a seeded, uniform 64-bit ``key`` to wrapped rows, independent of row order and partitioning.

    Rows with a unique ``doc_id`` are keyed on the id alone. Rows with a duplicate or null id are keyed on their
    content, plus a copy index to distinguish exact duplicates. This avoids skew however large a duplicate group is.
    """
    keyed = rows.withColumn("key", xxhash64(lit(seed), "row.doc_id"))
    dup_keys, num_dup_keys = materialize_and_count(
        keyed.groupBy("key").count().where("count > 1").select("key")
    )
    if not num_dup_keys:
        return keyed

    chunks = (
        keyed.join(dup_keys, "key", "left_semi")
        .groupBy("row")
        .count()
        .selectExpr("*", "xxhash64(to_json(row)) AS content")
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {COPIES_PER_RUN}L)) AS start"
        )
        .repartition("content", "start")
    )
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {COPIES_PER_RUN}, count) - 1)) AS copy",
    )
    rekeyed = copies.select("row", xxhash64(lit(seed), "content", "copy").alias("key"))
    return keyed.join(dup_keys, "key", "left_anti").unionByName(rekeyed)
