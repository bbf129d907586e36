"""Parallel JDBC reads and writes for relational database tables.

Spark commits JDBC writes per task, so a failed job could leave a partially written table, and a task retried after
executor loss could insert duplicates. To prevent this, rows are written to a staging table, validated by row count,
and then published in a single database transaction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from pannier.sources.files import Options
from pannier.sources.storage import StoragePath
from pannier.sources.stores import Store, Table
from pannier.workspace import new_scratch_path, unique_name

URL_SETTING = "spark.pannier.jdbc.url"
STAGING_ATTEMPTS = 3

# The default statement for renaming a table, and dialect-specific overrides.
_DEFAULT_RENAME_SQL = "ALTER TABLE {old} RENAME TO {new}"
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}

Bound = int | Decimal | date | datetime

# Supported partition column types in order of preference, each with a function that parses a bound from a string.
_BOUND_PARSERS = {
    IntegralType: lambda text: int(Decimal(text)),
    DecimalType: Decimal,
    TimestampNTZType | TimestampType: lambda text: datetime.fromisoformat(text[:19]),
    DateType: lambda text: date.fromisoformat(text[:10]),
}


@dataclass(frozen=True)
class Slices:
    """Partitioning for a JDBC read: ``count`` equal-width ranges of ``column`` between its expected bounds.

    Bounds are integers, decimals, dates or naive timestamps; missing bounds are queried from the database.
    With ``rebalance``, the database first counts the rows per partition in a single scan, and skewed partitions are
    split further on another column.
    """

    column: str
    lower: Bound | None = None
    upper: Bound | None = None
    count: int = 8
    rebalance: bool = True

    def conditions(self, quoted_column: str) -> list[str]:
        """Return the partition predicates. Every row matches exactly one, even if its value is null or out of bounds."""
        splits = [
            _to_sql_literal(split)
            for split in sorted({self._cut(index) for index in range(1, self.count)})
        ]
        if not splits:
            return ["1 = 1"]
        ranges = (
            f"{quoted_column} >= {low} AND {quoted_column} < {high}"
            for low, high in pairwise(splits)
        )
        return [
            f"({quoted_column} < {splits[0]} OR {quoted_column} IS NULL)",
            *ranges,
            f"{quoted_column} >= {splits[-1]}",
        ]

    def _cut(self, index: int) -> Bound:
        span = self.upper - self.lower
        if isinstance(span, Decimal):
            return self.lower + (span * index / self.count).quantize(span)
        return self.lower + span * index // self.count


def _to_sql_literal(bound: Bound) -> str:
    # Use JDBC escape syntax, which every driver translates to its database's native date and timestamp literals.
    if isinstance(bound, date):
        return f"{{{'ts' if isinstance(bound, datetime) else 'd'} '{bound}'}}"
    return f"{Decimal(bound):f}"


@dataclass(frozen=True)
class Database(Store):
    """The default schema of a JDBC connection.

    ``options`` are Spark's JDBC options, such as ``user`` and ``batchsize``. ``connections`` is the number of read
    partitions and the maximum number of write tasks. ``slices`` overrides the read partitioning by table name.
    """

    url: str = field(repr=False)
    options: Options = field(default_factory=dict, repr=False)
    connections: int = 8
    slices: Mapping[str, Slices] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return self.url.split(":")[1]

    def table(self, name: str, slices: Slices | None = None) -> JdbcTable:
        return JdbcTable(self, name, slices or self.slices.get(name))

    def table_names(self, spark: SparkSession) -> list[str]:
        names = []
        with self.connect(spark) as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in (
                    "TABLE",
                    "BASE TABLE",
                    "PARTITIONED TABLE",
                    "VIEW",
                ):
                    names.append(result_set.getString("TABLE_NAME"))
            stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
        return sorted(name.lower() if stores_uppercase else name for name in names)

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "batchsize": 10_000,
            # Derby stores strings as CLOBs, which it cannot compare.
            "pushDownPredicate": self.kind != "derby",
            **self.options,
        }
        return {name: str(value) for name, value in options.items()}

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection for a single transaction, committing on success and rolling back on error."""
        jvm = spark._jvm
        params = self.spark_options() | {"dbtable": "unused"}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(params)
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute ``statements`` in the database as a single transaction."""
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)

    def first_row(self, spark: SparkSession, query: str) -> list[str | None]:
        """Execute an aggregate query in the database and return its single row as strings."""
        with self.connect(spark) as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            result_set.next()
            return [
                result_set.getString(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def quoted(self, spark: SparkSession, *columns: str) -> str:
        """Return comma-separated column names, quoted as Spark quotes them when creating a table."""
        dialect = self._dialect(spark)
        return ", ".join(dialect.quoteIdentifier(column) for column in columns)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


@dataclass(frozen=True)
class JdbcTable(Table):
    """A relational database table accessed over JDBC.

    Without ``slices``, reads are partitioned on the first integer column, falling back to a decimal, timestamp or
    date column.
    """

    database: Database
    name: str
    slices: Slices | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain table name.")

    def __str__(self) -> str:
        return f"{self.name} in {self.database.kind}"

    def exists(self, spark: SparkSession) -> bool:
        return self.name.lower() in map(str.lower, self.database.table_names(spark))

    def address(self, spark: SparkSession) -> str:
        with self.database.connect(spark) as connection:
            server = re.split("[;?]", self.database.url)[0]
            return f"{server}/{connection.getCatalog()}/{connection.getSchema()}/{self.name.lower()}"

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._scan(spark)
        candidates = [
            column
            for dtype in _BOUND_PARSERS
            for column in df.schema
            if isinstance(column.dataType, dtype)
        ]
        if not (self.slices or candidates):
            return df
        slices = self.slices or Slices(
            candidates[0].name, count=self.database.connections
        )
        if None in (slices.lower, slices.upper):
            if slices.column not in (column.name for column in candidates):
                raise ValueError(
                    f"{self} has no integer, decimal, time or date column {slices.column}."
                )
            slices = self._with_bounds(spark, slices, df.schema[slices.column].dataType)
        predicates = self._conditions(spark, slices)
        if slices.rebalance and (
            other_columns := [
                column for column in candidates if column.name != slices.column
            ]
        ):
            predicates = self._without_heavy_slices(spark, predicates, other_columns[0])
        return self._scan(spark, predicates)

    def count(self, spark: SparkSession) -> int:
        return int(
            self.database.first_row(spark, f"SELECT COUNT(*) FROM {self.name}")[0]
        )

    def apply_changes(self, changes: DataFrame, key: str, is_deleted: str) -> None:
        """Stage only the changed rows, then apply the upserts and deletes in a single transaction."""
        spark = changes.sparkSession
        quoted_key = self.database.quoted(spark, key)
        delete_flag = self.database.quoted(spark, is_deleted)
        columns = self._scan(spark).columns
        with self._staged(
            changes.select(*columns, col(is_deleted).cast("int"))
        ) as staging:
            self.database.execute(
                spark,
                f"CREATE INDEX {staging}_key ON {staging} ({quoted_key})",
                f"DELETE FROM {self.name} WHERE {quoted_key} IN (SELECT {quoted_key} FROM {staging})",
                f"{self._insert_from(spark, staging, columns)} WHERE {delete_flag} = 0",
            )

    def _create(self, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self.database.execute(df.sparkSession, self._rename_from(staging))

    def _replace(self, df: DataFrame) -> None:
        spark = df.sparkSession
        with self._staged(df) as staging:
            # Delete and reinsert to preserve indexes and grants; drop the table only if its schema changes.
            if self._scan(spark).dtypes == df.dtypes:
                self.database.execute(
                    spark,
                    f"DELETE FROM {self.name}",
                    self._insert_from(spark, staging, df.columns),
                )
            else:
                self.database.execute(
                    spark, f"DROP TABLE {self.name}", self._rename_from(staging)
                )

    def _append(self, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self.database.execute(
                df.sparkSession, self._insert_from(df.sparkSession, staging, df.columns)
            )

    def _layout(self, df: DataFrame) -> list:
        # The database casts to its own types on insert, so only the column names must match.
        return sorted(df.columns)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a new staging table containing each row of ``df`` exactly once, and drop it on exit."""
        spark = df.sparkSession
        expected_count = df.count()
        options = {
            "numPartitions": self.database.connections,
            **self.database.spark_options(),
        }
        for _ in range(STAGING_ATTEMPTS):
            staging_table = self.database.table(unique_name("staging"))
            try:
                df.write.format("jdbc").options(
                    **options, dbtable=staging_table.name
                ).save()
                if staging_table.count(spark) == expected_count:
                    yield staging_table.name
                    return
            finally:
                if staging_table.exists(spark):
                    self.database.execute(spark, f"DROP TABLE {staging_table.name}")
        raise RuntimeError(
            f"Repeated tasks doubled rows in each of {STAGING_ATTEMPTS} attempts to write {self}."
        )

    def _insert_from(
        self, spark: SparkSession, staging: str, columns: list[str]
    ) -> str:
        quoted_columns = self.database.quoted(spark, *columns)
        return f"INSERT INTO {self.name} ({quoted_columns}) SELECT {quoted_columns} FROM {staging}"

    def _rename_from(self, staging: str) -> str:
        return _RENAME_SQL_BY_DIALECT.get(
            self.database.kind, _DEFAULT_RENAME_SQL
        ).format(old=staging, new=self.name)

    def _scan(
        self, spark: SparkSession, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read the table with one partition per predicate, or a single partition if none are given."""
        options = self.database.spark_options()
        return spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=options
        )

    def _conditions(self, spark: SparkSession, slices: Slices) -> list[str]:
        return slices.conditions(self.database.quoted(spark, slices.column))

    def _with_bounds(
        self,
        spark: SparkSession,
        slices: Slices,
        data_type: DataType,
        where: str = "1 = 1",
    ) -> Slices:
        """Fill in missing bounds from the rows matching ``where``. Use one partition if there are no non-null values."""
        name = self.database.quoted(spark, slices.column)
        min_max = self.database.first_row(
            spark, f"SELECT MIN({name}), MAX({name}) FROM {self.name} WHERE {where}"
        )
        if None in min_max:
            return replace(slices, count=1)
        parse_bound = next(
            parser
            for dtype, parser in _BOUND_PARSERS.items()
            if isinstance(data_type, dtype)
        )
        bounds = zip((slices.lower, slices.upper), min_max, strict=True)
        lower, upper = (
            parse_bound(queried if explicit is None else str(explicit))
            for explicit, queried in bounds
        )
        return replace(slices, lower=lower, upper=upper)

    def _without_heavy_slices(
        self, spark: SparkSession, predicates: list[str], column: StructField
    ) -> list[str]:
        count_exprs = ", ".join(
            f"COUNT(CASE WHEN {predicate} THEN 1 END)" for predicate in predicates
        )
        row_counts = list(
            map(
                int,
                self.database.first_row(
                    spark, f"SELECT {count_exprs} FROM {self.name}"
                ),
            )
        )
        balanced = []
        for predicate, row_count in zip(predicates, row_counts, strict=True):
            skew_factor = round(row_count * len(row_counts) / max(sum(row_counts), 1))
            if skew_factor > 1:
                subslices = self._with_bounds(
                    spark,
                    Slices(column.name, count=skew_factor),
                    column.dataType,
                    predicate,
                )
                balanced += (
                    f"{predicate} AND {subrange}"
                    for subrange in self._conditions(spark, subslices)
                )
            else:
                balanced.append(predicate)
        return balanced


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.pannier.jdbc.url``.

    If it is unset, a local session falls back to a new embedded Derby database running in the Spark process.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    scheme, _, directory = str(
        StoragePath(spark, new_scratch_path(spark, "store"))
    ).partition(":")
    location = directory if scheme == "file" else f"memory:{unique_name('store')}"
    return Database(f"jdbc:derby:{location};create=true")
