"""Pannier: load files, run SQL scripts and export the results, all on Spark."""

from pannier.operators.feeds import DeliveryRefused, Feed, load_feed
from pannier.operators.ingest import ingest_files
from pannier.operators.land import Landing, land_files
from pannier.operators.script import ScriptFailed, run_sql_script
from pannier.operators.transfer import (
    RowsLost,
    TransferFailed,
    transfer_table,
    transfer_tables,
)
from pannier.plans.batch import Batch, run_batch
from pannier.session import build_session
from pannier.sources.jdbc import Database, Slices
from pannier.sources.stores import (
    FileTable,
    Folder,
    Warehouse,
    WarehouseTable,
    WriteRefused,
)

__all__ = [
    "Batch",
    "Database",
    "DeliveryRefused",
    "Feed",
    "FileTable",
    "Folder",
    "Landing",
    "RowsLost",
    "ScriptFailed",
    "Slices",
    "TransferFailed",
    "Warehouse",
    "WarehouseTable",
    "WriteRefused",
    "build_session",
    "ingest_files",
    "land_files",
    "load_feed",
    "run_batch",
    "run_sql_script",
]
