"""Compact the small files that recurring loads leave in a partitioned table."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, xxhash64
from pyspark.sql.types import StructField

from pannier.frames import as_struct, create_small_df
from pannier.operators.lookup import lookup
from pannier.operators.skew import null_safe_isin
from pannier.session import DYNAMIC_OVERWRITE, settings
from pannier.sources.files import escape_glob
from pannier.sources.stores import WarehouseTable
from pannier.workspace import materialize

TARGET_FILE_BYTES = 128 << 20

# Schema of Spark's binaryFile source. File content is read only if a query uses that column.
_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def compact_table(
    spark: SparkSession, table_name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the partitions that have too many files, in a Parquet table with one partition column.

    A partition is allowed its bytes divided by ``target_bytes``, rounded up. One with more files is rewritten into at
    most that many; the others stay as they are. No row changes, and no file is replaced unless all new ones have been
    written. Returns the partition column, ``files_before``, ``bytes_before`` and ``files_after``.
    """
    table = WarehouseTable.as_stored(spark, table_name)
    if len(table.partition_by) != 1 or target_bytes < 1:
        raise ValueError(
            f"Compacting {table_name} takes exactly one partition column and a positive target size."
        )
    partition_field = table.read(spark).schema[table.partition_by[0]]

    before_df = _get_partition_file_stats(spark, table, partition_field).toDF(
        "value", "files_before", "bytes_before"
    )
    target_file_count = ceil(col("bytes_before") / target_bytes)
    partitions_to_compact = (
        before_df.where(col("files_before") > target_file_count)
        .select("value", _partition_label("value"), target_file_count)
        .collect()
    )
    if partitions_to_compact:
        _rewrite_partitions(spark, table, *zip(*partitions_to_compact, strict=True))

    after_df = _get_partition_file_stats(spark, table, partition_field).toDF(
        "value_after", "files_after", "bytes_after"
    )
    stats_df = before_df.join(after_df, expr("value <=> value_after"), "left").fillna(
        0, "files_after"
    )
    return stats_df.select(
        col("value").alias(partition_field.name),
        "files_before",
        "bytes_before",
        "files_after",
    )


def _get_partition_file_stats(
    spark: SparkSession, table: WarehouseTable, partition_field: StructField
) -> DataFrame:
    """Return a snapshot of each partition's value, data file count and size in bytes."""
    reader = spark.read.format("binaryFile").schema(
        as_struct(_LISTING_SCHEMA).add(partition_field)
    )
    files_df = reader.load(escape_glob(str(table.location(spark))))
    if table.read(spark).isEmpty():
        # The scan would fail without a partition directory to derive the partition column from.
        files_df = files_df.limit(0)
    return materialize(
        files_df.groupBy(partition_field.name).agg(
            count("*").alias("_files"), F.sum("length").alias("_bytes")
        )
    )


def _rewrite_partitions(
    spark: SparkSession,
    table: WarehouseTable,
    values: tuple,
    labels: tuple,
    file_counts: tuple,
) -> None:
    """Rewrite the given partitions with one task per output file, so that large partitions don't cause skew."""
    *file_offsets, total_files = accumulate(file_counts, initial=0)
    layout_rows = zip(labels, file_offsets, file_counts, strict=True)
    layout_df = create_small_df(
        spark, layout_rows, "_label STRING, _first_file INT, _allowance INT"
    )

    (partition_col,), table_df = table.partition_by, table.read(spark)
    # Hash the row's position rather than its values: it distinguishes duplicates and is stable across task retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_place"
    )
    affected_df = table_df.where(null_safe_isin(partition_col, list(values))).select(
        "*", _partition_label(partition_col), position_hash
    )
    file_id = expr("int(_first_file + pmod(_place, _allowance))")
    repartitioned_df = (
        lookup(affected_df, layout_df, "_label")
        .repartitionById(total_files, file_id)
        .select(*table_df.columns)
    )
    with settings(spark, {**DYNAMIC_OVERWRITE, "spark.sql.files.maxRecordsPerFile": 0}):
        repartitioned_df.write.insertInto(table.name, overwrite=True)


def _partition_label(column: str) -> Column:
    # Spark writes empty strings to the null partition, so the empty label can't collide with another partition's.
    return coalesce(col(column).cast("string"), lit("")).alias("_label")
