"""Helpers for order-insensitive row comparison and for running reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketlens.plans.sql import load_definition

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_matches_reference_query(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named reference query."""
    with create_duckdb_connection(data_dir) as conn:
        expected = conn.sql(load_definition(query_name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows and their duplicate counts match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert _is_close(left, right), f"{left} != {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_float_keys = [
        repr(value) for value in flattened if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in flattened if isinstance(value, float)
    ]
