"""Batch pipeline: ingest files, build result tables with SQL and export every result table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pannier.frames import union_all
from pannier.functions.sql import SqlFunction, register_functions
from pannier.operators.feeds import Feed, LoadReport, load_feed
from pannier.operators.job_folder import run_job_folder, write_job_folder
from pannier.operators.land import Landing, land_files, move_into_table
from pannier.operators.quarantine import get_quarantine_table_name
from pannier.operators.script import ScriptPath, run_sql_script
from pannier.operators.transfer import derive_jobs, run_jobs
from pannier.session import Settings
from pannier.sources.stores import Store, Warehouse


@dataclass(frozen=True, kw_only=True)
class Batch:
    """Configuration for a recurring batch run.

    Attributes:
        database: The warehouse database for feed tables and script results; created if it doesn't exist.
        landings: Raw files to copy, either for scripts to define tables over or to be moved into a table of raw lines.
        feeds: Files to parse and load into tables in the database.
        scripts: SQL files, run in order. They should rebuild their results so that reruns are idempotent.
        args, conf, views: Parameters, settings and additional inputs for the scripts; see ``run_sql_script``.
        functions: SQL functions that the scripts call, unqualified or as ``${function_database}.name``.
        results: A name pattern for the tables to export. Tables that files are loaded into are always excluded.
        sink: The store that result tables are exported to, under the same names.
        mode: The write mode for the sink.
        job_folder: If set, the export runs the job files in this directory, after adding one for each result table
            that has none. Edit a file to change its sink table name or write mode, or add one to export another copy.
    """

    database: str
    landings: Sequence[Landing] = ()
    feeds: Sequence[Feed] = ()
    scripts: Sequence[ScriptPath]
    args: Mapping[str, Any] = field(default_factory=dict)
    conf: Settings = field(default_factory=dict)
    views: Mapping[str, DataFrame] = field(default_factory=dict)
    functions: Sequence[SqlFunction] = ()
    results: str = "*"
    sink: Store
    mode: str = "overwrite"
    job_folder: str | None = None


@dataclass(frozen=True)
class BatchReport:
    """Summary of a batch run: the landed files, a load report per feed and the sink row count per result table."""

    landed_files: list[str]
    loads: list[LoadReport]
    sink: Store
    sink_rows: dict[str, int]

    def exported_rows(self, spark: SparkSession) -> DataFrame:
        """Read all exported tables from the sink and union them, with each row's table name in ``result_table``."""
        tables = {name: self.sink.table(name).read(spark) for name in self.sink_rows}
        return union_all(
            df.select(lit(name).alias("result_table"), "*")
            for name, df in tables.items()
        )


def run_batch(spark: SparkSession, batch: Batch) -> BatchReport:
    """Load new files, run the scripts and export the results.

    A failed load or script raises immediately, so stale or partial results never reach the sink. No path is loaded
    twice and everything downstream is rebuilt, so the same call handles initial loads, incremental runs and restarts.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": batch.database}
    )
    landed_files = [
        name for landing in batch.landings for name in land_files(spark, landing)
    ]
    table_landings = [landing for landing in batch.landings if landing.table]
    for landing in table_landings:
        move_into_table(spark, landing.folder, f"{batch.database}.{landing.table}")
    load_reports = [
        load_feed(spark, replace(feed, table=f"{batch.database}.{feed.table}"))
        for feed in batch.feeds
    ]

    conf = {**register_functions(spark, batch.database, *batch.functions), **batch.conf}
    for script in batch.scripts:
        run_sql_script(
            spark,
            script,
            batch.args,
            conf,
            batch.database,
            batch.views,
            keep_result=False,
        )

    warehouse = Warehouse(batch.database)
    input_tables = {
        name.lower()
        for feed in batch.feeds
        for name in (feed.table, get_quarantine_table_name(feed.table))
    }
    input_tables |= {landing.table.lower() for landing in table_landings}
    jobs = [
        job
        for job in derive_jobs(spark, warehouse, batch.results, batch.mode)
        if job.source not in input_tables
    ]
    if batch.job_folder is None:
        return BatchReport(
            landed_files,
            load_reports,
            batch.sink,
            run_jobs(spark, jobs, warehouse, batch.sink),
        )
    write_job_folder(spark, jobs, batch.job_folder)
    return BatchReport(
        landed_files,
        load_reports,
        batch.sink,
        run_job_folder(spark, batch.job_folder, warehouse, batch.sink),
    )
