"""Helpers for comparing Spark results with their reference SQL definitions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

from tillbook.definitions import load_definition

TABLES = (
    "feed_files",
    "feed_lines",
    "user_order_log",
    "user_activity_log",
    "customer_research",
    "stored_d_item",
    "stored_d_customer",
    "stored_d_city",
    "stored_f_sales",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str, tables: Sequence[str] = TABLES) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each of the given tables in `data_dir`."""
    connection = duckdb.connect()
    for table in tables:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows and their counts match, ignoring order. Only floats are compared with a tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    extra = sorted(
        (to_multiset(actual) - to_multiset(expected)).elements(), key=sort_key
    )
    missing = sorted(
        (to_multiset(expected) - to_multiset(actual)).elements(), key=sort_key
    )
    assert len(extra) == len(
        missing
    ), f"surplus rows {extra[:3]}, missing rows {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the named SQL definition run on `data_dir`."""
    assert_matches_sql(result, load_definition(name), data_dir)


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, tables: Sequence[str] = TABLES
) -> None:
    with connect(data_dir, tables) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())
