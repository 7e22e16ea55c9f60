"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` columns, followed by new ones given as SQL expressions."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by the key expressions and compute the named measures. With no keys, aggregate globally."""
    grouped = rows.groupBy(*map(expr, keys))
    return grouped.agg(*(expr(f"{sql} AS `{name}`") for name, sql in measures.items()))


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], name_col: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `name_col` (the source column name) and `value` (cast to double)."""
    pairs = ", ".join(f"{text_literal(column)}, double({column})" for column in columns)
    return rows.selectExpr(
        *kept, f"stack({len(columns)}, {pairs}) AS ({name_col}, value)"
    )


def double_literal(value: float | None) -> str:
    """Build a SQL double literal that round-trips without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text_literal(value: str) -> str:
    """Build a SQL string literal, escaping backslashes, quotes and `$` (to prevent variable substitution)."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array_of(elements: Iterable[str], element_type: str) -> str:
    """Build a SQL array from the expressions, cast so that it keeps its element type when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return array_of(map(text_literal, values), "string")


def double_array(values: Iterable[float | None]) -> str:
    """Build a SQL array of double literals."""
    return array_of(map(double_literal, values), "double")
