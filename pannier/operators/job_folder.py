"""Transfer jobs stored as small, human-editable JSON files in a folder.

A job file looks like ``{"source": "by_day", "sink": "daily_trips", "mode": "overwrite"}``; the mode is optional.
"""

import json
import logging
import re
from collections.abc import Collection, Iterable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pannier.frames import create_small_df
from pannier.operators.transfer import TransferFailed, TransferJob, summarize_error
from pannier.sources.storage import StoragePath
from pannier.sources.stores import WRITE_MODES, Store

log = logging.getLogger(__name__)

JOB_SUFFIX = ".json"
_TABLE_NAME = re.compile("[a-z][a-z0-9_]*")


class JobEntry(NamedTuple):
    """An entry in the job folder. ``body`` is the file's text, or None if there is none to read."""

    entry_name: str
    is_folder: bool
    body: str | None = None

    @property
    def is_job(self) -> bool:
        return not self.is_folder and self.entry_name.endswith(JOB_SUFFIX)


def write_job_folder(
    spark: SparkSession, jobs: Iterable[TransferJob], folder: str
) -> None:
    """Write each job to a file named after its sink table. An existing file is kept, as it may have been edited."""
    StoragePath(spark, folder).mkdir()
    for job in jobs:
        job_path = StoragePath(spark, folder) / f"{job.sink}{JOB_SUFFIX}"
        if not job_path.exists():
            job_path.write_text(json.dumps(asdict(job), indent=2) + "\n")


def read_job_folder(spark: SparkSession, folder: str) -> list[JobEntry]:
    """List the folder and read the text of its job files."""
    path = StoragePath(spark, folder)
    if not path.exists():
        raise FileNotFoundError(f"There is no job folder {folder}.")
    entries = (JobEntry(*entry) for entry in path.entries())
    return [
        (
            entry._replace(body=_read_text_or_none(path / entry.entry_name))
            if entry.is_job
            else entry
        )
        for entry in entries
    ]


def parse_job(body: str | None) -> TransferJob:
    """Parse a JSON job config, ignoring unknown keys. Raises ``ValueError`` with the reason if it is invalid."""
    try:
        config = json.loads(body or "", parse_constant=_reject_constant)
    except ValueError as error:
        raise ValueError(f"The job is not valid JSON: {error}") from error
    if not isinstance(config, dict):
        raise ValueError("The job is not a JSON object.")
    for key in ("source", "sink"):
        table_name = config.get(key)
        if not isinstance(table_name, str) or not _TABLE_NAME.fullmatch(table_name):
            raise ValueError(
                f"The job's {key} is {table_name!r}, which is not a table name."
            )
    mode = config.get("mode", TransferJob.mode)
    if mode not in WRITE_MODES:
        raise ValueError(
            f"The job's mode is {mode!r}, not one of {', '.join(WRITE_MODES)}."
        )
    return TransferJob(config["source"], config["sink"], mode)


def run_job_entries(
    spark: SparkSession,
    entries: Iterable[JobEntry],
    source: Store,
    sink: Store,
    allowed_tables: Collection[str] | None = None,
) -> DataFrame:
    """Run the jobs in ``entries`` in name order, continuing after failures.

    Jobs may read the tables in ``allowed_tables``, by default all tables in ``source``. Returns one row per entry:
    ``entry_name``, ``outcome`` (done, failed or skipped), ``sink_rows`` if done and ``reason`` if failed.
    """
    allowed_tables = (
        source.table_names(spark) if allowed_tables is None else allowed_tables
    )

    def run_entry(entry: JobEntry) -> tuple[str, int | None, str | None]:
        if not entry.is_job:
            return "skipped", None, None
        try:
            job = parse_job(entry.body)
            if job.source not in allowed_tables:
                raise ValueError(f"There is no source table {job.source}.")
            return "done", job.run(spark, source, sink), None
        except Exception as error:
            log.warning(
                "Transfer job %s failed: %s", entry.entry_name, summarize_error(error)
            )
            return "failed", None, summarize_error(error)

    report = [(entry.entry_name, *run_entry(entry)) for entry in sorted(entries)]
    return create_small_df(
        spark,
        report,
        "entry_name STRING, outcome STRING, sink_rows BIGINT, reason STRING",
    )


def run_job_folder(
    spark: SparkSession, folder: str, source: Store, sink: Store
) -> dict[str, int]:
    """Run the folder's jobs in name order and return each sink table's row count.

    All jobs are attempted. If any failed or couldn't be read, ``TransferFailed`` is then raised with their file names.
    """
    row_counts, failures = {}, {}
    for entry in (entry for entry in read_job_folder(spark, folder) if entry.is_job):
        try:
            job = parse_job(entry.body)
            row_counts[job.sink] = job.run(spark, source, sink)
        except Exception as error:
            log.warning(
                "Transfer job %s failed: %s", entry.entry_name, summarize_error(error)
            )
            failures[entry.entry_name] = error
    if failures:
        raise TransferFailed(failures, row_counts) from next(iter(failures.values()))
    return row_counts


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a number")


def _read_text_or_none(path: StoragePath) -> str | None:
    try:
        return path.read_text()
    except UnicodeDecodeError:
        return None
