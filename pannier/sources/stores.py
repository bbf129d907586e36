"""Data sources and sinks. A *store* is a collection of named tables: a warehouse database, folder or SQL database."""

import json
import secrets
from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import BinaryType, StringType, StructType

from pannier.session import settings
from pannier.sources.files import Options, read_options, write_options
from pannier.sources.storage import StoragePath
from pannier.workspace import unique_name

WRITE_MODES = ("errorifexists", "append", "overwrite")

# Sibling folder of a file-based table, where previous versions are archived on overwrite.
REPLACED_FOLDER = "_replaced"

# In a single-column CSV file a null would be a blank line, which readers skip, so write an explicit marker.
SINGLE_COLUMN_NULL_MARKER = r"\N"

_STAGING_TABLE = "pannier_staging"


class WriteRefused(Exception):
    """Raised when a write is rejected before any data is modified."""


class Table(ABC):
    """A reference to a table that may not exist yet."""

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def address(self, spark: SparkSession) -> str:
        """Return the canonical path of the table's data, regardless of how the table was referenced."""

    @abstractmethod
    def _create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The table must not exist yet."""

    @abstractmethod
    def _replace(self, df: DataFrame) -> None:
        """Overwrite the existing table with ``df``, leaving it unchanged until all rows are written."""

    @abstractmethod
    def _append(self, df: DataFrame) -> None:
        """Append ``df``, which must have the existing table's columns in the same order."""

    def overlaps(self, spark: SparkSession, other: "Table") -> bool:
        """Return whether the two tables share a location, or one is nested inside the other."""
        outer, inner = sorted(
            (table.address(spark).rstrip("/") + "/" for table in (self, other)), key=len
        )
        return inner.startswith(outer)

    def count(self, spark: SparkSession) -> int:
        """Return the table's current row count."""
        return self.read(spark).count()

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write ``df``, creating the table if needed. ``mode`` sets the behavior when the table already exists."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}."
            )
        if not self.exists(df.sparkSession):
            self._create(df)
        elif mode == "overwrite":
            self._replace(df)
        elif mode == "append":
            existing_df = self.read(df.sparkSession)
            if self._layout(existing_df) != self._layout(df):
                raise WriteRefused(
                    f"{self} has the columns {self._layout(existing_df)}, not {self._layout(df)}."
                )
            self._append(df.select(*(f"`{name}`" for name in existing_df.columns)))
        else:
            raise WriteRefused(f"{self} exists already.")

    def apply_changes(self, changes: DataFrame, key: str, delete_col: str) -> None:
        """Upsert ``changes`` by ``key``, deleting rows where ``delete_col`` is true. Expects one change per key."""
        existing_df = self.read(changes.sparkSession)
        unchanged_df = existing_df.join(changes, key, "left_anti").select(
            *existing_df.columns
        )
        self._replace(
            unchanged_df.unionByName(
                changes.where(~col(delete_col)).select(*existing_df.columns)
            )
        )

    def _layout(self, df: DataFrame) -> list:
        return sorted(df.dtypes)


class Store(ABC):
    """A collection of named tables."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a reference to the table ``name``."""

    @abstractmethod
    def table_names(self, spark: SparkSession) -> list[str]:
        """Return the store's table names in sorted order."""


def _rebalance_by_partition(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    # Produces few files per partition; unlike repartition, it lets adaptive execution split a skewed partition.
    return df.hint("rebalance", *partition_by) if partition_by else df


def _fail_on_text_value(df: DataFrame, text: str) -> DataFrame:
    """Add a check that fails the job if any value in a string column equals ``text``."""
    error = raise_error(
        f"The text {text} would read back as null; choose another nullValue or format."
    )
    columns = {
        name: col(f"`{name}`") for name, data_type in df.dtypes if data_type == "string"
    }
    return df.withColumns(
        {
            name: when(value == text, error).otherwise(value)
            for name, value in columns.items()
        }
    )


def _unique_attempt_options() -> dict[str, int]:
    # Writes to a path share a temporary folder by default, so an append would also commit a killed job's leftovers.
    return {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}


@dataclass(frozen=True)
class WarehouseTable(Table):
    """A Parquet table in the Spark catalog. With ``purge``, overwritten files bypass the trash."""

    name: str
    partition_by: tuple[str, ...] = ()
    purge: bool = False

    @classmethod
    def as_stored(cls, spark: SparkSession, name: str) -> "WarehouseTable":
        """Return a reference to the existing table ``name``, with its partition columns read from the catalog."""
        return cls(
            name,
            tuple(
                column.name
                for column in spark.catalog.listColumns(name)
                if column.isPartition
            ),
        )

    def __str__(self) -> str:
        return self.name

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def declare(self, spark: SparkSession, schema: StructType) -> None:
        """Create an empty table if none exists. Raise ``WriteRefused`` if an existing one has different columns."""
        columns = [(column.name, column.dataType.simpleString()) for column in schema]
        if not self.exists(spark):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            )
        elif (existing_columns := self._layout(self.read(spark))) != sorted(columns):
            raise WriteRefused(
                f"{self} has the columns {existing_columns}, not {sorted(columns)}."
            )

    def location(self, spark: SparkSession) -> StoragePath | None:
        """Return the existing table's storage location, or ``None`` for a view."""
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        return (
            StoragePath(spark, details["Location"]) if "Location" in details else None
        )

    def address(self, spark: SparkSession) -> str:
        if self.exists(spark):
            return str(self.location(spark) or self.name.lower())
        database, _, name = self.name.rpartition(".")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        return str(StoragePath(spark, database_uri) / name.lower())

    def _create(self, df: DataFrame) -> None:
        _rebalance_by_partition(df, self.partition_by).write.partitionBy(
            *self.partition_by
        ).saveAsTable(self.name, "parquet")

    def _replace(self, df: DataFrame) -> None:
        database, dot, _ = self.name.rpartition(".")
        staging_table = replace(
            self, name=f"{database}{dot}{unique_name(_STAGING_TABLE)}"
        )
        staging_table._create(df)
        df.sparkSession.sql(f"DROP TABLE {self}{' PURGE' if self.purge else ''}")
        df.sparkSession.sql(f"ALTER TABLE {staging_table} RENAME TO {self}")
        if self.partition_by:
            # A catalog may move the table's folder on rename but keep the old partition locations.
            df.sparkSession.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")

    def _append(self, df: DataFrame) -> None:
        with settings(df.sparkSession, _unique_attempt_options()):
            _rebalance_by_partition(df, self.partition_by).write.insertInto(self.name)


@dataclass(frozen=True)
class Warehouse(Store):
    """A database in the Spark catalog, excluding temporary views and staging tables from incomplete overwrites."""

    database: str

    def table(self, name: str) -> WarehouseTable:
        return WarehouseTable(f"{self.database}.{name}")

    def table_names(self, spark: SparkSession) -> list[str]:
        tables = spark.sql(f"SHOW TABLES IN {self.database}").collect()
        names = (table.tableName for table in tables if not table.isTemporary)
        return sorted(name for name in names if not name.startswith(_STAGING_TABLE))


@dataclass(frozen=True)
class FileTable(Table):
    """A folder of Parquet, ORC, CSV or JSON files, partitioned by the ``partition_by`` columns.

    The schema is stored alongside the data in ``_schema.json``, so that text formats and empty tables round-trip.
    An overwrite writes to a staging folder and renames it into place. Nothing is deleted: the previous version is
    archived in the sibling ``_replaced`` folder.
    """

    path: str
    format: str = "parquet"
    options: Options = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.path

    def exists(self, spark: SparkSession) -> bool:
        # A failed initial write leaves a folder with only hidden entries, which doesn't count as a table.
        names = [entry.name for entry in StoragePath(spark, self.path).entries()]
        return any(
            name == "_schema.json" or not name.startswith(("_", ".")) for name in names
        )

    def address(self, spark: SparkSession) -> str:
        return str(StoragePath(spark, self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format)
        options = self.options
        schema_file = self._schema_file(spark)
        if schema_file.parent.is_dir() and schema_file.exists():
            schema = StructType.fromJson(json.loads(schema_file.read_text()))
            reader = reader.schema(schema)
            options = self._options_for(schema)
        return reader.options(**read_options(self.format, options)).load(self.path)

    def _create(self, df: DataFrame) -> None:
        self._append(df)
        self._schema_file(df.sparkSession).write_text(df.schema.json())

    def _replace(self, df: DataFrame) -> None:
        target = StoragePath(df.sparkSession, self.path)
        with target.parent.staging() as staging:
            replace(self, path=str(staging / "rows"))._create(df)
            (staging / "rows").take_place_of(
                target, target.parent / REPLACED_FOLDER / unique_name(target.name)
            )

    def _append(self, df: DataFrame) -> None:
        options = (
            write_options(self.format, self._options_for(df.schema))
            | _unique_attempt_options()
        )
        if options.get("nullValue") == SINGLE_COLUMN_NULL_MARKER:
            df = _fail_on_text_value(df, SINGLE_COLUMN_NULL_MARKER)
        writer = _rebalance_by_partition(df, self.partition_by).write.partitionBy(
            *self.partition_by
        )
        writer.options(**options).save(self.path, format=self.format, mode="append")

    def _options_for(self, schema: StructType) -> Options:
        if self.format != "csv":
            return self.options
        data_types = [
            column.dataType for column in schema if column.name not in self.partition_by
        ]
        # Only string and binary columns can contain newlines. Without them, large files stay splittable.
        multiline_options = {
            "multiLine": any(
                isinstance(dtype, StringType | BinaryType) for dtype in data_types
            )
        }
        null_options = (
            {"nullValue": SINGLE_COLUMN_NULL_MARKER, "quoteAll": True}
            if len(data_types) == 1
            else {}
        )
        return {**multiline_options, **null_options, **self.options}

    def _schema_file(self, spark: SparkSession) -> StoragePath:
        return StoragePath(spark, f"{self.path}/_schema.json")


@dataclass(frozen=True)
class Folder(Store):
    """A folder that stores each table at ``<path>/<name><suffix>``."""

    path: str
    format: str = "parquet"
    options: Options = field(default_factory=dict)
    suffix: str = ""

    def table(self, name: str) -> FileTable:
        return FileTable(f"{self.path}/{name}{self.suffix}", self.format, self.options)

    def table_names(self, spark: SparkSession) -> list[str]:
        names = (entry.name for entry in StoragePath(spark, self.path).entries())
        visible_names = (
            name
            for name in names
            if name.endswith(self.suffix) and not name.startswith(("_", "."))
        )
        return sorted(name.removesuffix(self.suffix) for name in visible_names)
