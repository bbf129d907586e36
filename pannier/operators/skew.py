"""Detect hot keys that cause data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pannier.session import get_shuffle_partitions

CENSUS_FRACTION = 0.01

# Keys with fewer occurrences in the sample are too small to cause skew, whatever their share of the rows.
MIN_SAMPLE_OCCURRENCES = 10


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that fill more than half an average shuffle partition.

    The number of hot keys is at most twice the partition count. They are estimated from a sample of the key column.
    Callers use them only for load balancing, so false positives and false negatives cannot affect results.
    """
    counts = df.select(key).sample(CENSUS_FRACTION, seed=0).groupBy(key).count()
    skew_threshold = counts.select(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = counts.where(
        (col("count") > skew_threshold) & (col("count") >= MIN_SAMPLE_OCCURRENCES)
    )
    return [value for value, _ in hot_keys.collect()]


def null_safe_isin(key: str, values: list) -> Column:
    """Return whether the column's value is in ``values``, which may include null. The result is never null."""
    return when(col(key).isNull(), None in values).otherwise(
        col(key).isin([v for v in values if v is not None])
    )
