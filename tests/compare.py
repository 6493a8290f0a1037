"""Helpers for comparing a job's output with a reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(warehouse: str, query: str) -> pa.Table:
    """Run a DuckDB query with each warehouse table registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(warehouse).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(result: DataFrame, warehouse: str, query: str) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    assert_same_table(result.toArrow(), run_sql(warehouse, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal, tolerating floating-point error from summation order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    pairs = zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    )
    for row, expected_row in pairs:
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} is not {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-11)
    return actual == expected
