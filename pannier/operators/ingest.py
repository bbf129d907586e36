"""Ingest a set of files into a warehouse table with exactly the declared schema.

For recurring feeds that may contain malformed lines, see ``pannier.operators.feeds``.
"""

from pyspark.sql import DataFrame, SparkSession

from pannier.frames import Schema
from pannier.sources.files import FileGlob, Options
from pannier.sources.stores import WarehouseTable


def ingest_files(
    spark: SparkSession,
    src_glob: str,
    table_name: str,
    schema: Schema,
    fmt: str = "csv",
    options: Options | None = None,
    checkpoint: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load the CSV, JSON, ORC, Parquet or text files that match ``src_glob`` into ``table_name`` and return the table.

    The load fails on a malformed record or a glob with no matches. ORC, Parquet and JSON are matched to the schema by
    column name, with nulls for missing columns. CSV is read with RFC 4180 quoting, and its header must list the
    schema's columns in order; pass ``header=False`` for files without one. If no value contains a line break, pass
    ``multiLine=False`` so that large files are split across tasks.

    Without ``checkpoint``, ``mode`` is the save mode for an existing table. With it, the checkpoint folder tracks the
    paths already loaded, and each call appends exactly the new files.
    """
    files = FileGlob(spark, src_glob)
    if checkpoint is None:
        WarehouseTable(table_name).write(files.read(schema, fmt, options), mode)
    else:
        writer = files.read_stream(schema, fmt, options).writeStream.trigger(
            availableNow=True
        )
        writer.toTable(
            table_name, format="parquet", checkpointLocation=checkpoint
        ).awaitTermination()
        spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
