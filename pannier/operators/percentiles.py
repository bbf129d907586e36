"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    floor,
    log2,
    signum,
    struct,
    when,
    xxhash64,
)

from pannier.operators.lookup import fits_broadcast, lookup
from pannier.workspace import materialize

BINS_PER_DOUBLING = 256


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and its nearest-rank percentiles as ``p<percent>`` columns.

    ``value_col`` must be numeric and non-null. Nulls in ``group_col`` form their own group. A histogram locates the
    narrow bin containing each target rank, so only the distinct values in those bins are shuffled and sorted. ``df``
    is scanned twice, so materialize it first.
    """
    # The lookup needs a single non-null join key, so hash (group, bin). The pair is also compared, in case of collisions.
    binned_df = df.withColumn("bin", _bin_index(col(value_col))).withColumn(
        "hash", xxhash64(group_col, "bin")
    )

    group_window = Window.partitionBy(group_col)
    target_bins = (
        binned_df.groupBy(group_col, "bin", "hash")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(group_window),
                "up_to": _running_count(group_window, "bin"),
            }
        )
        .where(array_contains(array(*map(_contains_percentile_rank, percents)), True))
        .select(
            "hash",
            struct(group_col, "bin").alias("wanted"),
            "size",
            expr("up_to - count AS below_bin"),
        )
    )
    if not fits_broadcast(target_bins):
        # Spark estimates an aggregate to be as large as its input until it is materialized.
        target_bins = materialize(target_bins)

    return (
        lookup(binned_df, target_bins, "hash", "inner")
        .where(struct(group_col, "bin") == col("wanted"))
        .groupBy(group_col, "bin", "size", "below_bin", value_col)
        .count()
        .withColumn(
            "up_to",
            col("below_bin")
            + _running_count(Window.partitionBy(group_col, "bin"), value_col),
        )
        .groupBy(group_col, "size")
        .agg(
            *(
                F.max(when(_contains_percentile_rank(percent), col(value_col))).alias(
                    f"p{percent}"
                )
                for percent in percents
            )
        )
    )


def _running_count(window: WindowSpec, order_col: str) -> Column:
    return F.sum("count").over(
        window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )


def _bin_index(value: Column) -> Column:
    """Return a bin index that is non-decreasing in ``value``. The log scale keeps the number of bins small."""
    return floor(
        signum(value) * log2(1 + F.abs(value.cast("double"))) * BINS_PER_DOUBLING
    )


def _contains_percentile_rank(percent: int) -> Column:
    """Return whether the ``count`` values ending at rank ``up_to`` include the percentile's rank."""
    scaled_rank = percent * col("size")
    return (100 * (col("up_to") - col("count")) < scaled_rank) & (
        100 * col("up_to") >= scaled_rank
    )
