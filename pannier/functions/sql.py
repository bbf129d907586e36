"""SQL UDFs for use in scripts. Spark inlines them and compiles them with the query."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from pannier.functions.fields import parse_field_sql
from pannier.functions.geo import geohash_sql


class SqlFunction(NamedTuple):
    """A scalar SQL UDF: its name, parameters as DDL, return type and body expression."""

    name: str
    parameters: str
    returns: str
    body: str

    @property
    def definition(self) -> str:
        return (
            f"{self.name}({self.parameters}) RETURNS {self.returns} RETURN {self.body}"
        )


def _make_field_parser(name: str, data_type: DataType) -> SqlFunction:
    return SqlFunction(
        name,
        "field STRING",
        data_type.simpleString(),
        parse_field_sql("field", data_type),
    )


GEOHASH7 = SqlFunction(
    "geohash7", "lat DOUBLE, lon DOUBLE", "string", geohash_sql("lat", "lon", 7)
)

FIELD_PARSERS = (
    _make_field_parser("int_field", IntegerType()),
    _make_field_parser("bigint_field", LongType()),
    _make_field_parser("money_field", DecimalType(8, 2)),
    _make_field_parser("time_field", TimestampNTZType()),
    _make_field_parser("text_field", StringType()),
)

ALL_FUNCTIONS = (GEOHASH7, *FIELD_PARSERS)


def register_functions(
    spark: SparkSession, database: str, *functions: SqlFunction
) -> dict[str, str]:
    """Register ``functions`` permanently in ``database`` so its views can use them, and return the script settings.

    The settings let a script call ``${function_database}.name(...)``, which no temporary function can shadow.
    """
    for function in functions:
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{function.definition}")
    return {"function_database": database}


@contextmanager
def temporary_functions(spark: SparkSession, *functions: SqlFunction) -> Iterator[None]:
    """Register temporary ``functions`` and drop them on exit. Fails if a name is already in use in the session."""
    with ExitStack() as stack:
        for function in functions:
            spark.sql(f"CREATE TEMPORARY FUNCTION {function.definition}")
            stack.callback(spark.sql, f"DROP TEMPORARY FUNCTION {function.name}")
        yield
