"""Parse text lines into typed records, preserving the raw text of lines that fail schema validation.

Each parser takes a DataFrame with a ``line`` column and returns its other columns, the schema's columns and
``corrupt_line``. For valid lines ``corrupt_line`` is null; for corrupt lines it holds the raw text and the schema's
columns are null. ``NOT NULL`` constraints are enforced. Blank lines are dropped.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from pannier.frames import Schema, as_struct
from pannier.functions.fields import parse_field_sql, is_null_marker_sql

LINE_SCHEMA = "line STRING"
CORRUPT_LINE = "corrupt_line"

# With this setting, a duplicate JSON key takes its last value; without it, the line is corrupt. Spark reads it during
# query planning, so it must stay set from the parser call until the job has started.
ALLOW_DUPLICATE_JSON_KEYS = {"spark.sql.variant.allowDuplicateKeys": True}


def parse_delimited(lines: DataFrame, schema: Schema, sep: str = ",") -> DataFrame:
    """Split each line on ``sep``, without quote handling or trimming. A line must have one valid field per column."""
    struct = as_struct(schema)
    fields = {name: f"get(_fields, {index})" for index, name in enumerate(struct.names)}
    record_sql = _struct_sql(
        {
            column.name: parse_field_sql(fields[column.name], column.dataType)
            for column in struct
        }
    )
    parsed = _drop_blank_lines(lines).withColumn(
        "_fields", split("line", re.escape(sep))
    )
    checks = [
        f"(_record.`{name}` IS NOT NULL OR {is_null_marker_sql(field)})"
        for name, field in fields.items()
    ]
    return _validate_records(
        parsed,
        lines.columns,
        struct,
        record_sql,
        [f"size(_fields) = {len(struct)}", *checks],
    )


def parse_json_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse each line as one JSON object. Each column's value must be absent, null or of the column's type.

    Spark's JSON reader coerces numbers to strings and ignores trailing text after the object, so this parses to
    variants instead, which preserve each value's original JSON type.
    """
    struct = as_struct(schema)
    # The JSON parser stops after one value, so wrap the line in an array and append a sentinel. The sentinel is the
    # second element only if the line is exactly one value. It is the line's own hash, so the line cannot spoof it.
    parsed = _drop_blank_lines(lines).selectExpr(
        "*", "try_parse_json('[' || line || ',' || xxhash64(line) || ']') AS _json"
    )
    checks = [
        "try_variant_get(_json, '$[1]', 'bigint') = xxhash64(line)",
        "_record IS NOT NULL",
        _lossless_check_sql("_record", "_json", "$[0]", struct),
    ]
    return _validate_records(
        parsed, lines.columns, struct, _json_value_sql("_json", "$[0]", struct), checks
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return only the valid records from a parser's output."""
    # A plain filter would be pushed down below the projections and reparse each line for every column it checks.
    return parsed.selectExpr(
        f"inline(if({CORRUPT_LINE} IS NULL, array(struct(* EXCEPT ({CORRUPT_LINE}))), NULL))"
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    line_without_cr = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return lines.where(r"line NOT IN ('', '\r')").withColumn("line", line_without_cr)


def _validate_records(
    parsed: DataFrame,
    input_columns: list[str],
    schema: StructType,
    record_sql: str,
    checks: list[str],
) -> DataFrame:
    """Evaluate ``record_sql`` once as ``_record``, and mark lines as corrupt unless they pass all ``checks``."""
    not_null_checks = [
        f"_record.`{column.name}` IS NOT NULL"
        for column in schema
        if not column.nullable
    ]
    return (
        parsed.selectExpr("*", f"{record_sql} AS _record")
        .selectExpr(
            "*", f"({' AND '.join(checks + not_null_checks)}) IS TRUE AS _is_good"
        )
        .selectExpr(
            *(f"`{name}`" for name in input_columns if name != "line"),
            *(
                f"if(_is_good, _record.`{name}`, NULL) AS `{name}`"
                for name in schema.names
            ),
            f"if(_is_good, NULL, line) AS {CORRUPT_LINE}",
        )
    )


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
        + ")"
    )


def _json_value_sql(variant: str, path: str, data_type: DataType) -> str:
    """Build SQL that extracts the value at ``path`` from a variant. Type mismatches at any depth become null."""

    def extract_as(ddl: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{ddl}')"

    source_type = f"schema_of_variant({extract_as('variant')})"
    match data_type:
        case StructType():
            fields = {
                field.name: _json_value_sql(
                    variant, f'{path}["{field.name}"]', field.dataType
                )
                for field in data_type
            }
            return f"if({extract_as('struct<>')} IS NULL, NULL, {_struct_sql(fields)})"
        case ArrayType(elementType=item_type):
            return f"transform({extract_as('array<variant>')}, item -> {_json_value_sql('item', '$', item_type)})"
        case IntegralType():
            type_check = f"{source_type} = 'BIGINT'"
        case FractionalType():
            type_check = f"substring_index({source_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        case BooleanType() | StringType():
            type_check = f"{source_type} = '{data_type.simpleString().upper()}'"
        case _:
            return parse_field_sql(
                _json_value_sql(variant, path, StringType()), data_type
            )
    return f"if({type_check}, {extract_as(data_type.simpleString())}, NULL)"


def _lossless_check_sql(
    value: str, variant: str, path: str, data_type: DataType
) -> str:
    """Build SQL that checks ``value`` (from ``_json_value_sql``) is null only where the JSON is absent or null."""
    match data_type:
        case StructType():
            field_args = (
                (
                    f"{value}.`{field.name}`",
                    variant,
                    f'{path}["{field.name}"]',
                    field.dataType,
                )
                for field in data_type
            )
            nested_check = " AND ".join(
                _lossless_check_sql(*args) for args in field_args
            )
        case ArrayType(elementType=item_type):
            items = f"try_variant_get({variant}, '{path}', 'array<variant>')"
            item_check = _lossless_check_sql("got", "item", "$", item_type)
            nested_check = f"NOT array_contains(zip_with({value}, {items}, (got, item) -> {item_check}), false)"
        case _:
            nested_check = "true"
    raw_value = f"try_variant_get({variant}, '{path}', 'variant')"
    return f"if({value} IS NULL, {raw_value} IS NULL OR is_variant_null({raw_value}), {nested_check})"
