"""Helpers for comparing results regardless of row order, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def read_part_file_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files without using Spark."""
    return "".join(part.read_text() for part in sorted(directory.glob("part-*"))).split(
        "\n"
    )[:-1]


def _strip_timezone(value):
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right and type(left) is type(right)


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order, with naive UTC timestamps."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        map(
            _strip_timezone,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        ),
        key=_sort_key,
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order but counting duplicates."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} (among {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the result has the same columns, numeric types and rows as ``sql`` run in DuckDB."""
    actual = result.toArrow()
    with connect_duckdb(tables_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field.name} is {actual_field.type}, expected {expected_field.type}"
    assert_rows_equal(actual, expected)
