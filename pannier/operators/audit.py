"""Table-level data quality checks: checksum comparison, row-level reconciliation and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from pannier.frames import is_nested, create_small_df, union_all
from pannier.sources.files import write_options

COPIES_PER_RUN = 10_000


def reconcile(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables, with ``source_rows`` and ``sink_rows``.

    The comparison is null-safe, and a changed row appears once per version. Both directions share a single shuffle,
    with duplicates pre-aggregated on the map side.
    """
    return (
        _union_with_source_flag(source, sink)
        .groupBy(*source.columns)
        .agg(*_source_and_sink_counts())
        .where("source_rows <> sink_rows")
    )


def compare_checksums(
    source: DataFrame, sink: DataFrame, group_column: str
) -> DataFrame:
    """Return ``source_rows``, ``sink_rows`` and whether the checksum ``matches`` for each value of ``group_column``.

    The checksum sums 64-bit row hashes, so it is order-independent but sensitive to duplicates. Only one row per task
    and group is shuffled, making it cheap enough for every export. Use ``reconcile`` to inspect groups that differ.
    """
    # Spark's hash skips nulls, so also hash a null flag per column, and hash nested values as JSON strings.
    values = [
        to_json(c.name, write_options("json")) if is_nested(c) else col(c.name)
        for c in source.schema
    ]
    row_hash = xxhash64(*values, *map(isnull, source.columns)).cast("decimal(20,0)")
    in_source = col("_in_source")
    return (
        _union_with_source_flag(source, sink)
        .groupBy(group_column)
        .agg(
            *_source_and_sink_counts(),
            (F.sum(when(in_source, row_hash).otherwise(-row_hash)) == 0).alias(
                "matches"
            ),
        )
    )


def find_missing_rows(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return the rows of ``source`` that are missing from ``sink``, once per missing occurrence.

    Equivalent to ``exceptAll``, which builds all copies of a row in a single task's memory. This version distributes
    them across partitions in bounded chunks.
    """
    missing_count = col("source_rows") - col("sink_rows")
    return (
        reconcile(source, sink)
        .where(missing_count > 0)
        .select(
            *source.columns,
            explode(sequence(missing_count, lit(1), lit(-COPIES_PER_RUN))).alias(
                "_left"
            ),
        )
        .repartition(*source.columns, "_left")
        .withColumn(
            "_copy", explode(sequence(lit(1), least("_left", lit(COPIES_PER_RUN))))
        )
        .select(*source.columns)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column in a single scan.

    Returns ``column_name``, ``row_count``, ``null_count``, ``distinct_count`` and ``top_count``, the number of rows
    with the most frequent value, which shows how skewed a join or grouping on the column would be.
    """
    # Unpivot each cell into a row with one field per data type, preserving its type and equality semantics.
    fields_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(dict(df.dtypes).values()))
    }
    cells = [
        struct(
            lit(index).alias("place"),
            df[index].isNull().alias("is_null"),
            *(
                (
                    df[index] if data_type == column_type else lit(None).cast(data_type)
                ).alias(field)
                for data_type, field in fields_by_type.items()
            ),
        )
        for index, (_, column_type) in enumerate(df.dtypes)
    ]
    frequencies = (
        df.select(inline(array(*cells)))
        .groupBy("place", "is_null", *fields_by_type.values())
        .count()
    )
    # Add a zero-count row per column so that every column appears in the profile even if the table is empty.
    zero_counts = [(index, True, 0) for index in range(len(df.columns))]
    zero_counts = create_small_df(
        df.sparkSession, zero_counts, "place INT, is_null BOOLEAN, count BIGINT"
    )
    count, is_null = col("count"), col("is_null")
    return (
        union_all([frequencies.select(*zero_counts.columns), zero_counts])
        .groupBy(get(lit(df.columns), "place").alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(count)).alias("top_count"),
        )
    )


def _union_with_source_flag(source: DataFrame, sink: DataFrame) -> DataFrame:
    if sorted(source.columns) != sorted(sink.columns):
        raise ValueError(
            f"The source has the columns {source.columns}, but the sink has {sink.columns}."
        )
    return union_all(
        [
            source.withColumn("_in_source", lit(True)),
            sink.withColumn("_in_source", lit(False)),
        ]
    )


def _source_and_sink_counts() -> list[Column]:
    return [
        count_if("_in_source").alias("source_rows"),
        count_if(~col("_in_source")).alias("sink_rows"),
    ]
