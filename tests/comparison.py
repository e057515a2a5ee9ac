"""Assertions for comparing tables, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from granary.statements import statement


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Exact columns sort first so floating-point error cannot misalign rows."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    approx_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in approx_indices
        ]
        return exact_values, [
            row[i] if isinstance(row[i], int | float) else -math.inf
            for i in sorted(approx_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` has the same columns and rows as the named SQL statement run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement(statement_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
