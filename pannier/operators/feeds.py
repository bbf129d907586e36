"""Load recurring file feeds incrementally: each path once, valid lines into a table and bad lines into quarantine."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from pannier.frames import Schema, as_struct, create_small_df
from pannier.operators.quarantine import LOAD_ID, QuarantinedTable
from pannier.session import settings
from pannier.sources.files import FileGlob, Options, write_options
from pannier.sources.records import (
    CORRUPT_LINE,
    ALLOW_DUPLICATE_JSON_KEYS,
    LINE_SCHEMA,
    parse_delimited,
    parse_json_lines,
)

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"
_LINE_PARSERS = {"delimited": parse_delimited, "json_lines": parse_json_lines}


@dataclass(frozen=True)
class Feed:
    """Configuration for a recurring file feed and its target warehouse table.

    Attributes:
        table: Target table for valid records, each with its ``source_file`` and ``load_id``. Bad lines go to
            ``<table>_quarantine``.
        files: A glob that selects the feed's files.
        schema: The record schema. In any format, a record with a null in a ``NOT NULL`` column is invalid.
        format: ``delimited`` or ``json_lines`` for the strict line parsers of ``pannier.sources.records``, or one of
            Spark's ``csv``, ``json``, ``orc``, ``parquet`` and ``text``.
        options: Options passed to the parser or Spark's reader.
        columns: SQL expressions over the schema that define the table's columns; ``pos.*`` flattens a struct.
        strict: Reject the whole delivery if it has any bad line.
        optional: Treat a glob with no matches as an empty delivery rather than an error.
    """

    table: str
    files: str
    schema: Schema
    format: str = "delimited"
    options: Options = field(default_factory=dict)
    columns: tuple[str, ...] = ()
    strict: bool = False
    optional: bool = False


@dataclass(frozen=True)
class LoadReport:
    """The files and line counts of one load. ``load_id`` is None if nothing was added to the table."""

    table: str
    new_files: list[str]
    known_files: list[str]
    good_lines: int = 0
    bad_lines: int = 0
    load_id: int | None = None


class DeliveryRefused(Exception):
    """A strict feed had bad lines. Nothing was loaded or recorded, so the corrected files can be redelivered."""

    def __init__(self, report: LoadReport):
        super().__init__(
            f"The delivery for {report.table} has {report.bad_lines} malformed lines and was refused."
        )
        self.report = report


def load_feed(spark: SparkSession, feed: Feed) -> LoadReport:
    """Atomically append the feed's files that have not been loaded yet.

    The files are scanned once, without a shuffle, and left in place. A path is marked as loaded when its rows are
    committed and is not reloaded even if its content changes later, so the load is idempotent.
    """
    files = FileGlob(spark, feed.files)
    base_path = str(files.base)
    matched_names = files.names()
    if not matched_names and not feed.optional:
        raise FileNotFoundError(f"No file matches {feed.files}.")

    table = QuarantinedTable(spark, feed.table)
    new_paths = table.never_loaded([f"{base_path}/{name}" for name in matched_names])
    new_names = [path.removeprefix(f"{base_path}/") for path in new_paths]
    known_names = sorted(set(matched_names) - set(new_names))

    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        records_df = _read_records(files, feed, new_names)
        table.declare(
            records_df.drop(CORRUPT_LINE).schema,
            records_df.select(SOURCE_FILE, CORRUPT_LINE).schema,
        )
        if not new_names:
            return LoadReport(feed.table, new_names, known_names)
        with table.stage(records_df, col(CORRUPT_LINE).isNotNull()) as staged:
            report_args = (
                feed.table,
                new_names,
                known_names,
                staged.accepted_rows,
                staged.rejected_rows,
            )
            if feed.strict and staged.rejected_rows:
                raise DeliveryRefused(LoadReport(*report_args))
            report = LoadReport(*report_args, table.publish(staged, new_paths))
    log.info(
        "%s: %d new files, %d good and %d bad lines",
        feed.table,
        len(new_names),
        report.good_lines,
        report.bad_lines,
    )
    return report


def get_file_outcomes(spark: SparkSession, feed: Feed, report: LoadReport) -> DataFrame:
    """Report the outcome of a load for each file in the feed's folder.

    Returns ``file_name``, ``outcome`` (loaded, already_landed or not_matched) and ``lines_loaded``, the number of rows
    that the file added to the table in this load.
    """
    outcomes = dict.fromkeys(FileGlob(spark, feed.files).base.walk(), "not_matched")
    outcomes |= dict.fromkeys(report.known_files, "already_landed") | dict.fromkeys(
        report.new_files, "loaded"
    )
    line_counts_df = (
        spark.table(report.table)
        .where(col(LOAD_ID) == report.load_id)
        .groupBy(col(SOURCE_FILE).alias("file_name"))
        .agg(count("*").alias("lines_loaded"))
    )
    outcomes_df = create_small_df(
        spark, outcomes.items(), "file_name STRING, outcome STRING"
    )
    return outcomes_df.join(line_counts_df, "file_name", "left").fillna(
        0, "lines_loaded"
    )


def _read_records(files: FileGlob, feed: Feed, file_names: list[str]) -> DataFrame:
    schema = as_struct(feed.schema)
    source_file = files.name_column()
    if parse := _LINE_PARSERS.get(feed.format):
        lines_df = files.read(LINE_SCHEMA, "text", names=file_names).withColumn(
            SOURCE_FILE, source_file
        )
        records_df = parse(lines_df, schema, **feed.options)
    elif feed.format in ("csv", "json"):
        options = {
            **feed.options,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_LINE,
        }
        read_schema = StructType([*schema, StructField(CORRUPT_LINE, StringType())])
        records_df = files.read(
            read_schema, feed.format, options, file_names
        ).withColumn(SOURCE_FILE, source_file)
        records_df = _enforce_not_null(records_df, schema)
    else:
        records_df = files.read(schema, feed.format, feed.options, file_names)
        records_df = records_df.withColumns(
            {SOURCE_FILE: source_file, CORRUPT_LINE: lit(None).cast("string")}
        )
        records_df = _enforce_not_null(records_df, schema)
    return records_df.selectExpr(
        *(feed.columns or (f"`{name}`" for name in schema.names)),
        SOURCE_FILE,
        CORRUPT_LINE,
    )


def _enforce_not_null(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Mark records that violate ``NOT NULL`` as corrupt.

    Spark's readers ignore the constraint and don't keep the raw line of such a record, so it is serialized as JSON.
    """
    null_predicate = " OR ".join(
        f"`{column.name}` IS NULL" for column in schema if not column.nullable
    )
    record_json = to_json(
        struct(*(f"`{name}`" for name in schema.names)), write_options("json")
    )
    return records_df.withColumn(
        CORRUPT_LINE,
        coalesce(CORRUPT_LINE, when(expr(null_predicate or "false"), record_json)),
    )
