"""Load a warehouse table and its quarantine table in one pass using write-audit-publish.

Rows are written once to a hidden staging directory, partitioned by whether they are rejected. The caller audits the
counts and may abort. Publishing renames each staged partition into its table as the next ``load_id`` partition.

The rename into the main table is the commit. It includes the ledger of source paths, so a path is recorded if and only
if its rows are committed. This requires atomic directory renames and a single writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import IntegerType, StructField, StructType

from pannier.frames import union_all
from pannier.operators.ledger import record_paths, find_unrecorded_paths
from pannier.sources.storage import StoragePath
from pannier.sources.stores import WarehouseTable

LOAD_ID = "load_id"
_LEDGER = "_ledger"


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from ``table``."""
    return f"{table}_quarantine"


def read_with_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Return the union of accepted and quarantined rows. Columns missing from either table are filled with nulls."""
    return union_all(
        [spark.table(table), spark.table(get_quarantine_table_name(table))]
    )


def get_latest_load_id(spark: SparkSession, table: str) -> int:
    """Return the table's latest ``load_id``, or 0 if it has no loads."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return max(
        (int(row.partition.removeprefix(f"{LOAD_ID}=")) for row in partitions),
        default=0,
    )


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been written to staging but is not yet visible to readers."""

    folder: StoragePath
    accepted_rows: int
    rejected_rows: int


class QuarantinedTable:
    """The warehouse table ``name`` paired with its quarantine table."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._table = _LoadPartitionedTable(spark, name)
        self._quarantine = _LoadPartitionedTable(spark, get_quarantine_table_name(name))

    def declare(self, accepted_schema: StructType, rejected_schema: StructType) -> None:
        """Prepare the main and quarantine tables for a load with the given schemas."""
        self._table.declare(accepted_schema)
        self._quarantine.declare(rejected_schema)
        # The previous run may have stopped after committing its load but before registering it in the catalog.
        if load_ids := self._table.load_ids():
            self._register(load_ids[-1])

    def never_loaded(self, paths: Sequence[str]) -> list[str]:
        """Return the ``paths`` that no published load has ingested."""
        if not self._table.load_ids():
            return sorted(paths)
        return find_unrecorded_paths(
            self._spark, self._table.folder, paths, below=f"{LOAD_ID}=*/{_LEDGER}"
        )

    @contextmanager
    def stage(self, df: DataFrame, is_rejected: Column) -> Iterator[StagedLoad]:
        """Write ``df`` to a staging directory. The rows are discarded unless published inside the ``with`` block."""
        counts = Observation()
        flagged_df = df.withColumn("is_rejected", is_rejected).observe(
            counts,
            count_if(~col("is_rejected")).alias("accepted"),
            count_if("is_rejected").alias("rejected"),
        )
        with self._table.folder.staging() as staging_dir:
            data_dir = staging_dir / "rows"
            flagged_df.write.partitionBy("is_rejected").parquet(str(data_dir))
            yield StagedLoad(data_dir, counts.get["accepted"], counts.get["rejected"])

    def publish(self, staged: StagedLoad, source_paths: Sequence[str]) -> int:
        """Commit the staged rows to both tables, record their ``source_paths`` and return the new ``load_id``."""
        load_id = 1 + max(
            self._table.load_ids() + self._quarantine.load_ids(), default=0
        )
        accepted_dir = staged.folder / "is_rejected=false"
        rejected_dir = staged.folder / "is_rejected=true"
        rejected_dir.mkdir()
        record_paths(accepted_dir / _LEDGER, source_paths)
        rejected_dir.rename(self._quarantine.partition(load_id))
        accepted_dir.rename(self._table.partition(load_id))
        self._register(load_id)
        return load_id

    def _register(self, load_id: int) -> None:
        self._quarantine.register(load_id)
        self._table.register(load_id)


class _LoadPartitionedTable:
    """A warehouse table with one partition per load."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._table = WarehouseTable(name, partition_by=(LOAD_ID,))

    @cached_property
    def folder(self) -> StoragePath:
        return self._table.location(self._spark)

    def declare(self, schema: StructType) -> None:
        self._table.declare(
            self._spark, StructType([*schema, StructField(LOAD_ID, IntegerType())])
        )

    def partition(self, load_id: int) -> StoragePath:
        return self.folder / f"{LOAD_ID}={load_id}"

    def load_ids(self) -> list[int]:
        entries = self.folder.entries() if self._table.exists(self._spark) else []
        parts = (entry.name.partition("=") for entry in entries)
        return sorted(int(value) for column, _, value in parts if column == LOAD_ID)

    def register(self, load_id: int) -> None:
        self._spark.sql(
            f"ALTER TABLE {self._table} ADD IF NOT EXISTS PARTITION ({LOAD_ID} = {load_id})"
        )
