"""Copy tables between stores. Executors read and write the rows; duplicates and nulls are preserved, order is not."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import StructType

from pannier.frames import is_nested, create_small_df
from pannier.sources.files import write_options
from pannier.sources.stores import Store, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransferJob:
    """A job that copies the ``source`` table in one store to the ``sink`` table in another, using a write mode."""

    source: str
    sink: str
    mode: str = "errorifexists"

    def run(self, spark: SparkSession, source: Store, sink: Store) -> int:
        """Run the transfer and return the sink table's resulting row count."""
        sink_count = _copy_table(
            spark, source.table(self.source), sink.table(self.sink), self.mode
        )
        log.info(
            "%s: the sink's table %s now has %d rows",
            self.source,
            self.sink,
            sink_count,
        )
        return sink_count


class RowsLost(Exception):
    """Raised when a write succeeds but the sink has fewer rows than expected."""


class TransferFailed(Exception):
    """Raised when any table fails to transfer. ``failures`` has the errors, ``delivered`` the others' row counts."""

    def __init__(self, failures: dict[str, Exception], row_counts: dict[str, int]):
        reasons = "; ".join(
            f"{table} ({summarize_error(error)})" for table, error in failures.items()
        )
        super().__init__(f"Could not transfer {reasons}")
        self.failures = failures
        self.delivered = row_counts


def transfer_table(
    spark: SparkSession, source: Table, sink: Table, mode: str = "errorifexists"
) -> DataFrame:
    """Copy all rows of ``source`` to ``sink``, then read the sink back and return it.

    Each can be a warehouse table, a directory of files or a relational database table, and they must not overlap.
    ``mode`` is ``errorifexists``, ``append`` or ``overwrite``; a write that the mode disallows raises ``WriteRefused``.
    Row counts are reconciled, and ``RowsLost`` is raised if the sink has fewer rows than expected.
    """
    _copy_table(spark, source, sink, mode)
    return sink.read(spark)


def derive_jobs(
    spark: SparkSession, source: Store, pattern: str = "*", mode: str = "errorifexists"
) -> list[TransferJob]:
    """Create one job, in name order, for each table that matches a pattern such as ``rpt_*|by_day``."""
    globs = pattern.lower().split("|")
    names = (
        name
        for name in source.table_names(spark)
        if any(fnmatchcase(name.lower(), glob) for glob in globs)
    )
    return [TransferJob(name, name, mode) for name in names]


def run_jobs(
    spark: SparkSession, jobs: Iterable[TransferJob], source: Store, sink: Store
) -> dict[str, int]:
    """Run the jobs sequentially and return each sink table's row count.

    A failed job doesn't stop the others: all are attempted, and then ``TransferFailed`` reports any failures.
    """
    row_counts, failures = {}, {}
    for job in jobs:
        try:
            row_counts[job.sink] = job.run(spark, source, sink)
        except Exception as error:
            failures[job.sink] = error
    if failures:
        raise TransferFailed(failures, row_counts) from next(iter(failures.values()))
    return row_counts


def transfer_tables(
    spark: SparkSession,
    database: str | Store,
    sink: Store,
    pattern: str = "*",
    mode: str = "errorifexists",
) -> DataFrame:
    """Copy each matching table from a warehouse database, or any other store, to ``sink`` under the same name.

    Returns ``table_name`` and ``sink_rows``, the row count in the sink. See ``run_jobs`` for failure handling.
    """
    source = Warehouse(database) if isinstance(database, str) else database
    row_counts = run_jobs(
        spark, derive_jobs(spark, source, pattern, mode), source, sink
    )
    return create_small_df(
        spark, row_counts.items(), "table_name STRING, sink_rows BIGINT"
    )


def nested_to_json(df: DataFrame) -> DataFrame:
    """Replace each array, map or struct column ``x`` with a JSON string ``x_json``, for sinks without nested types."""
    nested_cols = [field.name for field in df.schema if is_nested(field)]
    serialized_df = df.withColumns(
        {name: to_json(name, write_options("json")) for name in nested_cols}
    )
    return serialized_df.withColumnsRenamed(
        {name: f"{name}_json" for name in nested_cols}
    )


def json_to_nested(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the columns serialized by ``nested_to_json`` using the original ``schema``, keeping the JSON columns."""
    return df.withColumns(
        {
            field.name: from_json(f"{field.name}_json", field.dataType)
            for field in filter(is_nested, schema)
        }
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the query plans and stack traces that Spark appends."""
    return str(error).strip().partition("\n")[0] or type(error).__name__


def _copy_table(spark: SparkSession, source: Table, sink: Table, mode: str) -> int:
    if source.overlaps(spark, sink):
        raise ValueError(
            f"{source} cannot be transferred to {sink}, which is itself or overlaps it."
        )
    expected_count = source.count(spark) + (
        sink.count(spark) if mode == "append" and sink.exists(spark) else 0
    )
    sink.write(source.read(spark), mode)
    if (sink_count := sink.count(spark)) < expected_count:
        raise RowsLost(
            f"{sink} should hold {expected_count} rows after the transfer from {source}, but has {sink_count}."
        )
    return sink_count
