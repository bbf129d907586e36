"""Command-line interface: ``python -m pannier <command>``. The exit status is 0 only if every step succeeded."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pannier.config import read_batch, read_config, create_store
from pannier.operators.compaction import TARGET_FILE_BYTES, compact_table
from pannier.operators.feeds import DeliveryRefused
from pannier.operators.job_folder import (
    read_job_folder,
    run_job_entries,
    write_job_folder,
)
from pannier.operators.land import Landing, land_files
from pannier.operators.script import ScriptFailed, run_sql_script
from pannier.operators.transfer import TransferFailed, derive_jobs, run_jobs
from pannier.plans.batch import run_batch
from pannier.plans.publishing import REPORTS, publish_reports
from pannier.session import build_session
from pannier.sources.stores import WRITE_MODES, FileTable, Folder, Store, WriteRefused
from pannier.warehouse.erasure import erase_closed_accounts


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pannier").setLevel(logging.INFO)
    spark = spark or build_session(
        options.master, dict(options.conf), options.metastore
    )
    try:
        return options.run(spark, options) or 0
    except (
        DeliveryRefused,
        ScriptFailed,
        TransferFailed,
        WriteRefused,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"pannier: {error}", file=sys.stderr)
        return 1


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new files, run the SQL scripts and export the results, as a batch file describes."""
    report = run_batch(spark, read_batch(options.batch))
    _print_rows(report.sink_rows.items())


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the files that match a glob into a folder, keeping those that are there already."""
    _print_rows(
        [name] for name in land_files(spark, Landing(options.files, options.folder))
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL script, and show the start of its result or write all of it to a folder."""
    result_df = run_sql_script(
        spark, options.script, dict(options.arg), database=options.database
    )
    if options.output:
        FileTable(options.output, options.format).write(result_df)
    elif result_df.columns:
        result_df.show(truncate=False)


def _transfer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the matching tables from the source store to the sink store."""
    source, sink = _load_stores(options)
    _print_rows(
        run_jobs(
            spark,
            derive_jobs(spark, source, options.pattern, options.mode),
            source,
            sink,
        ).items()
    )


def _make_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one job file for each matching table of the source store."""
    source, _ = _load_stores(options)
    write_job_folder(
        spark, derive_jobs(spark, source, options.pattern, options.mode), options.folder
    )


def _run_jobs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run every job file of a folder, going on after a failure."""
    report = run_job_entries(
        spark, read_job_folder(spark, options.folder), *_load_stores(options)
    ).collect()
    _print_rows(report)
    return int(any(entry.outcome == "failed" for entry in report))


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute reports on the bicycle hire tables and write each to a subfolder of the output folder."""
    _print_rows(
        publish_reports(
            spark, options.tables, Folder(options.output, options.format), options.names
        ).items()
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the partitions of a warehouse table that have more files than their size calls for."""
    _print_rows(compact_table(spark, options.table, options.target_mib << 20).collect())


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the riders who closed their accounts from a warehouse database, for good."""
    _print_rows(erase_closed_accounts(spark, options.database).collect())


def _load_stores(options: argparse.Namespace) -> tuple[Store, Store]:
    config = read_config(options.stores)
    return create_store(config.get("source", {})), create_store(config.get("sink", {}))


def _print_rows(rows) -> None:
    for row in rows:
        print(*(value for value in row if value is not None), sep="\t")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    format_kwargs = {"choices": ("parquet", "orc", "csv", "json"), "default": "parquet"}
    parser = argparse.ArgumentParser(
        "pannier", description="Load files, run SQL scripts and export the results."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default as configured for spark-submit"
    )
    parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    parser.add_argument(
        "--metastore",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="keep tables in the Hive metastore, so that they outlive the command",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("run", _run).add_argument(
        "batch", help="a TOML file that describes the batch"
    )

    land_parser = add_command("land", _land)
    land_parser.add_argument("files", help="a glob such as '/drops/*.*'")
    land_parser.add_argument("folder")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("script")
    sql_parser.add_argument("--database", help="the database to start in")
    sql_parser.add_argument(
        "--arg", **key_value_kwargs, help="a value for :NAME in the script"
    )
    sql_parser.add_argument("--output", help="a new folder for the result")
    sql_parser.add_argument("--format", **format_kwargs)

    transfer_parser = add_command("transfer", _transfer)
    make_jobs_parser = add_command("make-jobs", _make_jobs)
    run_jobs_parser = add_command("run-jobs", _run_jobs)
    for subparser in (transfer_parser, make_jobs_parser, run_jobs_parser):
        subparser.add_argument(
            "stores", help="a TOML file with a [source] and a [sink]"
        )
    for subparser in (make_jobs_parser, run_jobs_parser):
        subparser.add_argument("folder", help="the folder of job files")
    for subparser in (transfer_parser, make_jobs_parser):
        subparser.add_argument(
            "--pattern", default="*", help="the tables to take, such as 'rpt_*|by_day'"
        )
        subparser.add_argument("--mode", choices=WRITE_MODES, default="errorifexists")

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "tables", help="a folder with one <table>.parquet per table"
    )
    report_parser.add_argument("output")
    report_parser.add_argument(
        "names",
        nargs="+",
        choices=sorted(REPORTS),
        metavar="name",
        help=", ".join(sorted(REPORTS)),
    )
    report_parser.add_argument("--format", **format_kwargs)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="a table with one partition column")
    compact_parser.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of a full file",
    )

    add_command("erase-closed-accounts", _erase).add_argument("database")
    return parser
