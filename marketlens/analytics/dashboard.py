"""Dashboard datasets: filter options, the filtered explorer view, and precomputed cubes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketlens.analytics.delivery import QUARTILES
from marketlens.analytics.kpis import (
    monthly_trend,
    purchase_time_patterns,
    value_distribution,
)
from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.functions.expressions import aggregate, derive
from marketlens.functions.measures import IS_NEGATIVE
from marketlens.functions.times import month_label
from marketlens.operators.ordering import running_totals
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

ALL = "All"

# 2^14 registers give a 0.8% standard error and near-exact counts for cardinalities up to a few thousand.
_HLL_LG_CONFIG_K = 14


def filter_orders(
    master: DataFrame,
    state: str = ALL,
    category: str = ALL,
    date_from: str = ALL,
    date_to: str = ALL,
) -> DataFrame:
    """Filter delivered rows by state, category and inclusive ISO date range; 'All' disables a filter."""
    df = filter_delivered(master)
    if state != ALL:
        df = df.filter(col("customer_state") == state)
    if category != ALL:
        df = df.filter(col("product_category") == category)
    if date_from != ALL:
        df = df.filter(
            f"date(order_purchase_timestamp) >= DATE '{date.fromisoformat(date_from)}'"
        )
    if date_to != ALL:
        df = df.filter(
            f"date(order_purchase_timestamp) <= DATE '{date.fromisoformat(date_to)}'"
        )
    return df


def explorer_panels(filtered_orders: DataFrame) -> DataFrame:
    """Compute the data for every explorer chart as (panel, label, orders, amount) rows."""
    chart_cols = (
        "order_purchase_timestamp",
        "total_price",
        "review_score",
        "payment_type",
        "delivery_delta_days",
    )
    df = materialize(
        filter_delivered(filtered_orders).select("order_status", *chart_cols)
    )
    delay_quartiles = exact_quantiles(
        filter_reviewed(df), ["delivery_delta_days"], QUARTILES, by="review_score"
    )
    quartile_panels = create_small_table(
        df.sparkSession,
        [
            (panel, str(score), stats.size, value)
            for (_, score), stats in delay_quartiles.items()
            for panel, value in zip(
                ("delta_q1", "delta_median", "delta_q3"), stats.values, strict=True
            )
        ],
        "panel string, label string, orders bigint, amount double",
    )
    other_panels = (
        df.selectExpr("'total'", "'all'", "count(*)", "NULL"),
        monthly_trend(df).selectExpr(
            "'month'", month_label("month_end"), "orders", "revenue"
        ),
        value_distribution(df, "review_score").selectExpr(
            "'score'", "string(review_score)", "orders", "share_pct"
        ),
        value_distribution(df, "payment_type").selectExpr(
            "'payment'", "payment_type", "orders", "share_pct"
        ),
        purchase_time_patterns(df).selectExpr(
            "dimension", "coalesce(left(day_name, 3), string(slot))", "orders", "NULL"
        ),
    )
    return reduce(DataFrame.union, other_panels, quartile_panels)


def filter_options(master: DataFrame) -> DataFrame:
    """Return the numbered state and category filter options and the date range bounds."""
    values = filter_delivered(master).selectExpr(
        """stack(3, 'state', customer_state, 'category', product_category,
                    'date', string(date(order_purchase_timestamp))) AS (filter_name, option_value)"""
    )
    ranked = running_totals(
        values.dropna().distinct(), ["filter_name"], ["option_value"], place="1"
    )
    filter_names_expr = """CASE WHEN filter_name = 'date'
                       THEN array(if(place = 1, 'date_from', NULL), if(place = place_total, 'date_to', NULL))
                       ELSE array(filter_name) END"""
    observed_options = ranked.selectExpr(
        f"explode(array_compact({filter_names_expr}))",
        "if(filter_name = 'date', 0, int(place))",
        "option_value",
    )
    default_options = create_small_table(
        master.sparkSession,
        [
            ("state", 0, ALL),
            ("category", 0, ALL),
            ("date_from", 0, None),
            ("date_to", 0, None),
        ],
        "filter_name string, option_no int, option_value string",
    )
    return aggregate(
        default_options.union(observed_options),
        "filter_name",
        "option_no",
        option_value="max(option_value)",
    )


def monthly_cube(master: DataFrame) -> DataFrame:
    """Build a KPI cube over the observed combinations of state, category and month; null means 'All'."""
    dimensions = ("customer_state", "product_category", "month")
    base_agg = aggregate(
        _delivered_with_month(master),
        *dimensions,
        row_count="count(*)",
        price_sum="sum(total_price)",
        priced="count(total_price)",
        score_sum="sum(review_score)",
        scored="count(review_score)",
        negatives=f"count_if({IS_NEGATIVE})",
    )
    return _build_cube(
        base_agg,
        dimensions,
        orders="sum(row_count)",
        revenue="sum(price_sum)",
        avg_order_value="try_divide(sum(price_sum), sum(priced))",
        avg_review="try_divide(sum(score_sum), sum(scored))",
        negative_pct="100D * sum(negatives) / sum(row_count)",
    )


def unique_customer_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of exact order counts and approximate distinct customer counts by state and month.

    `orders` must have one row per order. HLL sketches are built once at the finest grain and merged for each rollup.
    """
    dimensions = ("customer_state", "month")
    base_agg = aggregate(
        _delivered_with_month(orders).filter("customer_unique_id IS NOT NULL"),
        *dimensions,
        row_count="count(*)",
        # Hash the id first because hll_sketch_agg ignores empty strings.
        buyers=f"hll_sketch_agg(xxhash64(customer_unique_id), {_HLL_LG_CONFIG_K})",
    )
    return _build_cube(
        base_agg,
        dimensions,
        orders="sum(row_count)",
        unique_customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def _delivered_with_month(master: DataFrame) -> DataFrame:
    return derive(
        filter_delivered(master), month=month_label("order_purchase_timestamp")
    )


def _build_cube(
    base_agg: DataFrame, dimensions: Sequence[str], **measures: str
) -> DataFrame:
    """Cube pre-aggregated rows. Rows with a null dimension count only towards that dimension's 'All' total."""
    is_selectable = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in dimensions
    )
    agg_exprs = [
        expr(sql).alias(name)
        for name, sql in {**measures, "is_choice": is_selectable}.items()
    ]
    return (
        base_agg.cube(*dimensions).agg(*agg_exprs).filter("is_choice").drop("is_choice")
    )
