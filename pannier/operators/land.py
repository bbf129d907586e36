"""Copy raw source files, keeping their names, into the landing folder that SQL scripts define tables over."""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, copy_files
from pyspark.sql import SparkSession

from pannier.frames import create_small_df
from pannier.operators.ledger import record_paths, find_unrecorded_paths
from pannier.sources.files import FileGlob
from pannier.sources.records import LINE_SCHEMA
from pannier.sources.storage import StoragePath
from pannier.sources.stores import WarehouseTable, WriteRefused
from pannier.workspace import unique_name

TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Landing:
    """Configuration for landing the files that match the glob ``files`` in ``folder``.

    Unless ``optional``, at least one file must match. Landed file names are recorded in the ``ledger`` folder, by
    default a hidden sibling of ``folder``. This lets a script move landed files away, as ``LOAD DATA INPATH`` does,
    without them being landed again. If ``table`` is set, the batch itself moves them into that table in its database;
    see ``move_into_table``.
    """

    files: str
    folder: str
    ledger: str | None = None
    table: str | None = None
    optional: bool = False


def land_files(spark: SparkSession, landing: Landing) -> list[str]:
    """Copy the matching files whose names are not in the ledger, byte for byte, and return those names.

    The copy runs on the executors and requires file systems that PyArrow supports. A file appears under its final name
    only when complete and is never overwritten, so the next run resumes an interrupted one.
    """
    files = FileGlob(spark, landing.files)
    folder = StoragePath(spark, landing.folder)
    ledger = (
        StoragePath(spark, landing.ledger)
        if landing.ledger
        else folder.parent / f"_{folder.name}_ledger"
    )
    matched_names = files.names()
    if not matched_names and not landing.optional:
        raise FileNotFoundError(f"No file matches {landing.files}.")
    if new_names := find_unrecorded_paths(spark, ledger, matched_names):
        with folder.staging() as staging:
            _copy_bytes(spark, new_names, files.base, staging, folder)
        record_paths(ledger, new_names)
    return new_names


def move_into_table(spark: SparkSession, folder: str, table_name: str) -> None:
    """Move a landing folder's contents into a warehouse table with a single ``line`` column, creating it if needed.

    Files and subfolders are renamed rather than copied, so the folder and table must share a file system. They keep
    their names under a new subfolder of the table, so they never collide. The next call resumes an interrupted move.
    """
    options = r"lineSep '\n', recursiveFileLookup 'true'"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({LINE_SCHEMA}) USING text OPTIONS ({options})"
    )
    if spark.table(table_name).dtypes != [("line", "string")]:
        raise WriteRefused(
            f"{table_name} is not a table of lines, so no files can be moved into it."
        )
    landing_path = StoragePath(spark, folder)
    load_path = WarehouseTable(table_name).location(spark) / unique_name("load")
    for name, _ in landing_path.entries():
        if not name.startswith(("_", ".")):
            (landing_path / name).rename(load_path / name)
    spark.catalog.refreshTable(table_name)


def _copy_bytes(
    spark: SparkSession,
    file_names: list[str],
    source: StoragePath,
    staging: StoragePath,
    target: StoragePath,
) -> None:
    """Stream each file from ``source`` into ``staging``, and then move it into ``target``."""
    source_uri, staging_uri, target_uri = map(_to_arrow_uri, (source, staging, target))

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, target_folder = FileSystem.from_uri(target_uri)
        _, staging_folder = FileSystem.from_uri(staging_uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                temp_path = f"{staging_folder}/{uuid.uuid4().hex}"
                target_path = f"{target_folder}/{name}"
                if filesystem.get_file_info(target_path).type == FileType.NotFound:
                    copy_files(
                        f"{source_uri}/{quote(name)}",
                        temp_path,
                        destination_filesystem=filesystem,
                    )
                    filesystem.create_dir(posixpath.dirname(target_path))
                    filesystem.move(temp_path, target_path)
            yield batch

    task_count = min(
        len(file_names), TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    files_df = create_small_df(
        spark, [(name,) for name in file_names], "name STRING"
    ).repartition(task_count)
    files_df.mapInArrow(copy_partition, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _to_arrow_uri(path: StoragePath) -> str:
    return quote(str(path.resolve()), safe="/:@").replace("s3a://", "s3://")
