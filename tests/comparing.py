"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quaymart import plain_sql


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_query(folder, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference shared definitions such as `hits` and `current_orders`."""
    return to_tuples(
        pa.table(connect_duckdb(folder).sql(plain_sql.with_definitions(query)))
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timezone-aware timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(to_tuples(table), key=_sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sorted(expected, key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring timestamp units and time zones."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(job, result: pa.Table, folder) -> None:
    actual = result.drop_columns(plain_sql.unchecked_columns(job))
    expected = pa.table(connect_duckdb(folder).sql(plain_sql.statement(job)))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)
