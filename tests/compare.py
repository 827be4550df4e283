"""Helpers for comparing a DataFrame with DuckDB results over the same tables."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.sources.tables import SCHEMAS
from spokeflow.sql_text import with_shared_relations


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared relations and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, with_shared_relations(query)))


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_naive_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        map(_strip_timezone, _to_naive_utc(column).to_pylist())
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual, expected = to_sorted_rows(result), sorted(expected, key=_sort_key)
    if len(actual) != len(expected) or not all(
        len(left) == len(right) and all(map(_values_match, left, right))
        for left, right in zip(actual, expected)
    ):
        actual_set = set(map(repr, actual))
        expected_set = set(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}\n"
            f"surplus: {sorted(actual_set - expected_set)[:4]}\nmissing: {sorted(expected_set - actual_set)[:4]}"
        )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result matches the query's column names, types and rows."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    types = [
        [_to_naive_utc(column).type for column in table.columns]
        for table in (actual, expected)
    ]
    assert types[0] == types[1], types
    assert_rows(actual, to_sorted_rows(expected))
