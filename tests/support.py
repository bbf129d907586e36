"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pannier.frames import as_struct
from pannier.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    """Parse a string such as ``05-01 08:30`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def write_files(folder: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_struct(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, tables: str) -> pa.Table:
    """Run DuckDB SQL over a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return connection.sql(sql).to_arrow_table()


def bag(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons count duplicates but ignore row order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a rounding tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(sql, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual, expected = bag(actual), bag(expected)
    unexpected = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
