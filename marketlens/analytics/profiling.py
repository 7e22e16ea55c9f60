"""Profiling and data quality checks for the raw tables, to run before relying on downstream results."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, project, text_literal
from marketlens.sources.tables import Tables, create_small_table

# Tables that hold business records; excludes the category translation lookup.
PROFILED_TABLES = (
    "market_orders",
    "market_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
)
_UNIQUE_KEY_COLUMNS = {"market_customers": "customer_id", "market_orders": "order_id"}
_NULL_CHECK_TIMESTAMPS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
_MAX_ZIP_HISTOGRAM_ROWS = 10


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's position, data type and null count, with its table's row and column counts."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"""named_struct('table_name', {text_literal(name)}, 'column_name', {text_literal(column)},
                             'column_position', {position}, 'data_type', '{data_type}', 'row_count', count(*),
                             'column_count', {len(table.columns)}, 'null_count', count(*) - count(`{column}`))"""
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        return aggregate(table, columns=f"array({column_structs})").selectExpr(
            "inline(columns)"
        )

    return _union_all(profile_table(name, table) for name, table in tables.items())


def example_rows(tables: Tables, count: int = 3) -> DataFrame:
    """Return up to `count` rows from each table as JSON."""
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    return _union_all(
        project(table.limit(count), table_name=text_literal(name), example=json_expr)
        for name, table in tables.items()
    )


def content_profile(tables: Tables) -> DataFrame:
    """Return each column's row, null and exact distinct counts, plus total length for string columns."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        # Add zero to normalize -0.0 to 0.0 before comparing numbers as strings.
        stack_args = ", ".join(
            f"{text_literal(column)}, string(`{column}`{' + 0D' if data_type == 'double' else ''})"
            for column, data_type in table.dtypes
        )
        return table.selectExpr(
            f"{text_literal(name)} AS table_name",
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, value)",
        )

    keys = ("table_name", "column_name")
    value_counts = aggregate(
        _union_all(unpivot_table(*entry) for entry in tables.items()),
        *keys,
        "value",
        copies="count(*)",
    )
    # Add a metadata row per column so that columns of empty tables still appear in the result.
    column_metadata = create_small_table(
        value_counts.sparkSession,
        [
            (name, column, dtype == "string", 0)
            for name, table in tables.items()
            for column, dtype in table.dtypes
        ],
        "table_name string, column_name string, is_text boolean, copies bigint",
    )
    return aggregate(
        value_counts.unionByName(column_metadata, allowMissingColumns=True),
        *keys,
        row_count="sum(copies)",
        null_count="sum(if(value IS NULL, copies, 0))",
        distinct_count="count(value)",
        text_length="if(bool_or(is_text), coalesce(sum(copies * length(value)), 0), NULL)",
    )


def group_size_histogram(
    table: DataFrame, key: str, size_expr: str = "count(*)"
) -> DataFrame:
    """Group rows by `key` and count the groups of each size."""
    return aggregate(aggregate(table, key, size=size_expr), "size", groups="count(*)")


def exploration_report(tables: Tables) -> DataFrame:
    """Report row counts, key uniqueness, null timestamps, fan-out histograms and the review score distribution."""
    orders = tables["market_orders"]
    sections = [
        _build_report_section("rows", tables[name], f"'{name}'", "count(*)")
        for name in PROFILED_TABLES
    ]
    for name, key in _UNIQUE_KEY_COLUMNS.items():
        distinct_count = f"count(DISTINCT {key})"
        status = f"if({distinct_count} = count(*), 'UNIQUE', 'DUPLICATES')"
        sections.append(
            _build_report_section(
                "keys", tables[name], f"'{name}'", distinct_count, status=status
            )
        )

    null_count_entries = ", ".join(
        f"'{column}', count_if({column} IS NULL)" for column in _NULL_CHECK_TIMESTAMPS
    )
    null_counts = aggregate(orders, missing=f"map({null_count_entries})").selectExpr(
        "explode(missing)"
    )
    sections.append(_build_report_section("nulls", null_counts, "key", "value"))

    zip_histogram = group_size_histogram(
        tables["geolocation"], "geolocation_zip_code_prefix"
    )
    histograms = {
        "orders_per_customer": group_size_histogram(orders, "customer_id"),
        "items_per_order": group_size_histogram(tables["order_items"], "order_id"),
        "methods_per_order": group_size_histogram(
            tables["order_payments"], "order_id", "count(DISTINCT payment_type)"
        ),
        "rows_per_zip": zip_histogram.orderBy("size").limit(_MAX_ZIP_HISTOGRAM_ROWS),
    }
    sections += [
        _build_report_section(name, df, "string(size)", "groups")
        for name, df in histograms.items()
    ]

    scores = aggregate(tables["order_reviews"], "review_score", reviews="count(*)")
    pct_expr = "round(100D * reviews / sum(reviews) OVER (), 1)"
    sections.append(
        _build_report_section(
            "scores",
            scores,
            "coalesce(string(review_score), 'null')",
            "reviews",
            pct=pct_expr,
        )
    )
    return _union_all(sections)


def _build_report_section(
    name: str,
    df: DataFrame,
    item: str,
    amount: str,
    pct: str = "double(NULL)",
    status: str = "string(NULL)",
) -> DataFrame:
    return project(
        df, section=f"'{name}'", item=item, amount=amount, pct=pct, status=status
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
