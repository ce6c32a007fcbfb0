"""Helpers for comparing Spark results with SQL definitions and lists of expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from seektrail.definitions import load_definition


def run_sql(data_dir: str, sql: str):
    """Run a query in DuckDB, with each table in `data_dir` as a view, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts."""
    return run_sql(data_dir, load_definition(name)).to_pylist()


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float error."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert (
        actual_table.schema.names == expected_table.schema.names
    ), f"{actual_table.schema} != {expected_table.schema}"
    for actual_field, expected_field in zip(actual_table.schema, expected_table.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(collect_tuples(actual_table), collect_tuples(expected_table))
