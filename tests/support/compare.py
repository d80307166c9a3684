"""Helpers for comparing results against DuckDB queries and plain Python rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.sources.tables import SCHEMAS, get_table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with a relative and absolute tolerance for floats."""
    actual, expected = (
        sorted(collect_rows(rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def _order(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        matches = (_is_close(*pair, tolerance) for pair in zip(actual, expected))
        return len(actual) == len(expected) and all(matches)
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
