"""Join a dimension table to a fact table whose join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pannier.operators.skew import find_hot_keys, null_safe_isin
from pannier.session import get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Say whether Spark's estimate of the frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, which has one or a few rows per ``join_key``; ``how`` is ``left`` or ``inner``.

    A dimension table within the broadcast threshold is broadcast. A larger one uses a shuffle join, with the fact rows
    of hot keys salted across all partitions and only those keys' dimension rows replicated. Pass ``census`` to detect
    hot keys from a cheaper source of the key column than ``fact_df``. A stream cannot be counted, so all its keys are
    treated as hot.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), join_key, how)

    salt_count = get_shuffle_partitions(fact_df.sparkSession)
    is_hot = (
        lit(True)
        if fact_df.isStreaming
        else null_safe_isin(
            join_key, find_hot_keys(fact_df if census is None else census, join_key)
        )
    )
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    hashable_cols = [
        name
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(is_hot, pmod(xxhash64(*hashable_cols), lit(salt_count))).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot, salt_count - 1).otherwise(0).cast("long"))
    )
    fact_df, dim_df = fact_df.withColumn("_salt", salt), dim_df.withColumn(
        "_salt", exploded_salts
    )
    return fact_df.join(dim_df, [join_key, "_salt"], how).drop("_salt")
