"""Strict parsing of string fields into typed values.

Spark's casts are lenient: they trim whitespace, accept ``1e3`` and ``2024-06`` and drop excess decimal places. Here a
string must match its type's format and be in range, or it parses to null.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# The two representations of null in a delimited file.
NULL_MARKERS = ("", "\\N")

# Regex patterns for the accepted value formats.
INTEGER_PATTERN = "-?[0-9]+"
FLOAT_PATTERN = "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?"
BOOLEAN_PATTERN = "true|false"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"


def get_type_pattern(data_type: DataType) -> str:
    """Return the anchored regex that a string must match to be parsed as ``data_type``."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            pattern = INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = f"{INTEGER_PATTERN}(?:[.][0-9]{{1,{scale}}})?"
        case DoubleType() | FloatType():
            pattern = FLOAT_PATTERN
        case BooleanType():
            pattern = BOOLEAN_PATTERN
        case DateType():
            pattern = DATE_PATTERN
        case TimestampNTZType():
            pattern = TIMESTAMP_PATTERN
        case _:
            raise ValueError(
                f"A text field cannot hold the type {data_type.simpleString()}."
            )
    return f"\\A(?:{pattern})\\z"


def is_null_marker_sql(field: str) -> str:
    """Return a SQL predicate that is true if ``field`` is a null marker."""
    markers = ", ".join(f"r'{marker}'" for marker in NULL_MARKERS)
    return f"{field} IN ({markers})"


def parse_field_sql(field: str, data_type: DataType) -> str:
    """Return SQL that parses ``field`` as ``data_type``; null if it is a null marker, malformed or out of range."""
    if isinstance(data_type, StringType):
        return f"if({is_null_marker_sql(field)}, NULL, {field})"
    return f"if({field} RLIKE r'{get_type_pattern(data_type)}', try_cast({field} AS {data_type.simpleString()}), NULL)"
