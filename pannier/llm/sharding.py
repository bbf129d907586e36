"""Write a corpus as shards in seeded random order, using a two-pass external shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.types import StructType

from pannier.llm.rows import with_row_keys, wrap_rows
from pannier.workspace import materialize

# Estimated memory overhead per record, excluding its values.
RECORD_OVERHEAD_BYTES = 64

# Row counts are prefix-summed in sections of this many buckets, so no single task processes every bucket's count.
BUCKETS_PER_SECTION = 4096


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Write ``docs`` in random order to a new Parquet directory at ``path``, partitioned by shard, and read them back.

    The first pass uses a seeded hash to partition rows into buckets of about ``bucket_bytes``. The second loads one
    bucket at a time, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a uniform permutation
    of the corpus, which is split into ``num_shards`` contiguous ranges whose row counts differ by at most one.

    Every input row is returned unchanged, including nulls and empty texts, with its ``shard`` and its ``slot`` in that
    shard. Both are contiguous from 0 unless there are fewer rows than shards. Input columns with those names are
    replaced. Duplicate rows are shuffled independently. The order is deterministic for the same rows, seed and bucket
    size, so task retries write identical output. Empty input produces an empty directory, and an error is raised if
    ``path`` already exists.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "There must be at least one shard, and a bucket must have a size."
        )
    rows = wrap_rows(docs, "shard", "slot")
    record_bytes = octet_length(col("row").cast("string")) + RECORD_OVERHEAD_BYTES
    num_rows, total_bytes = rows.agg(
        greatest(count("*"), lit(1)), coalesce(F.sum(record_bytes), lit(0))
    ).first()

    bucketed = with_row_keys(rows, seed).withColumn(
        "bucket", pmod("key", lit(total_bytes // bucket_bytes + 1))
    )
    cogrouped = bucketed.groupBy("bucket").cogroup(
        _compute_bucket_offsets(bucketed).groupBy("bucket")
    )
    schema = (
        StructType().add("row", rows.schema["row"].dataType).add("position", "long")
    )
    sharded = (
        cogrouped.applyInArrow(partial(_shuffle_bucket, seed), schema)
        .withColumn("shard", expr(f"int(position * {num_shards} DIV {num_rows}L)"))
        .selectExpr(
            "row.*",
            "shard",
            f"position - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards} AS slot",
        )
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its offset ``first``, the total row count of all preceding buckets."""
    counts = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("section", expr(f"bucket DIV {BUCKETS_PER_SECTION}"))
    )
    sections = counts.groupBy("section").agg(F.sum("count").alias("rows"))
    section_offset = F.sum("rows").over(Window.orderBy("section")) - col("rows")
    local_offset = F.sum("count").over(
        Window.partitionBy("section").orderBy("bucket")
    ) - col("count")
    counts = counts.join(
        sections.select("section", section_offset.alias("earlier")), "section"
    )
    return materialize(
        counts.select("bucket", (col("earlier") + local_offset).alias("first"))
    )


def _shuffle_bucket(seed: int, records: pa.Table, start: pa.Table) -> pa.Table:
    # Input order is nondeterministic, so sort by key first. NumPy's shuffle uses the Fisher-Yates algorithm.
    order = np.argsort(records["key"].to_numpy())
    np.random.default_rng([seed % 2**64, start["bucket"][0].as_py()]).shuffle(order)
    return pa.table(
        {
            "row": records["row"].take(order),
            "position": start["first"][0].as_py() + np.arange(len(order)),
        }
    )
