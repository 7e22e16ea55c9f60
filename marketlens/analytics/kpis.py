"""Headline KPIs, time trends and payment metrics for delivered orders.

Metrics are computed over master table rows, so an order with two reviews counts twice unless stated otherwise.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from marketlens.analytics.master import filter_delivered, filter_reviewed
from marketlens.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    string_array,
)
from marketlens.functions.measures import (
    IS_DELIVERED,
    IS_NEGATIVE,
    IS_SCORED,
    ROUNDED_AVG_ORDER_VALUE,
    ROUNDED_REVENUE,
    ROUNDED_AVG_REVIEW,
    mean_days,
    percent,
)
from marketlens.functions.times import DAY_NAMES, month_label
from marketlens.sources.storage import materialize
from marketlens.sources.tables import create_small_table

# Default columns of the correlation matrix.
CORRELATION_COLUMNS = (
    "review_score",
    "delivery_time_days",
    "delivery_delta_days",
    "is_late",
    "total_price",
    "total_freight",
    "freight_ratio",
    "order_item_count",
    "payment_installments",
    "seller_customer_distance_km",
    "same_state",
    "product_weight_g",
    "product_photos_qty",
)


def overall_kpis(master: DataFrame) -> DataFrame:
    """Return one row with distinct orders and customers, revenue, and mean order value, score and delivery time."""
    return aggregate(
        filter_delivered(master),
        total_orders="count(DISTINCT order_id)",
        unique_customers="count(DISTINCT customer_unique_id)",
        total_revenue=ROUNDED_REVENUE,
        avg_order_value=ROUNDED_AVG_ORDER_VALUE,
        avg_review_score=ROUNDED_AVG_REVIEW,
        avg_delivery_days=f"round({mean_days('delivery_time_days')}, 1)",
    )


def service_summary(master: DataFrame) -> DataFrame:
    """Return one row of service metrics. Rates use all delivered rows, reviewed or not, as the denominator."""
    return aggregate(
        filter_delivered(master),
        total_orders="count(*)",
        total_revenue=ROUNDED_REVENUE,
        avg_order_value=ROUNDED_AVG_ORDER_VALUE,
        avg_review_score=ROUNDED_AVG_REVIEW,
        negative_review_rate=f"round({percent(IS_NEGATIVE)}, 2)",
        avg_delivery_days=f"round({mean_days('delivery_time_days')}, 1)",
        late_delivery_rate=f"round({percent('is_late = 1')}, 1)",
    )


def headline_kpis(master: DataFrame) -> DataFrame:
    """Return one row with volume and revenue KPIs and the ratio of late to on-time negative review rates."""
    is_reviewed = f"{IS_DELIVERED} AND {IS_SCORED}"
    is_reviewed_with_dates = f"{is_reviewed} AND delivery_time_days IS NOT NULL AND delivery_delta_days IS NOT NULL"
    kpis = aggregate(
        master,
        master_rows="count(*)",
        delivered_rows=f"count_if({IS_DELIVERED})",
        total_revenue=f"sum(total_price) FILTER (WHERE {IS_DELIVERED})",
        avg_order_value=f"avg(total_price) FILTER (WHERE {IS_DELIVERED})",
        unique_customers=f"count(DISTINCT if({IS_DELIVERED}, customer_unique_id, NULL))",
        negative_pct=percent(IS_NEGATIVE, is_reviewed),
        late_negative_pct=percent(
            IS_NEGATIVE, f"{is_reviewed_with_dates} AND is_late = 1"
        ),
        ontime_negative_pct=percent(
            IS_NEGATIVE, f"{is_reviewed_with_dates} AND is_late = 0"
        ),
    )
    return derive(
        kpis, late_multiplier="try_divide(late_negative_pct, ontime_negative_pct)"
    )


def negative_rate_comparison(master: DataFrame) -> DataFrame:
    """Return one row of negative review rates for late vs. on-time and same-state vs. cross-state deliveries."""
    late_pct = percent(IS_NEGATIVE, "is_late = 1")
    on_time_pct = percent(IS_NEGATIVE, "is_late = 0")
    return aggregate(
        filter_reviewed(master),
        late_negative_pct=late_pct,
        ontime_negative_pct=on_time_pct,
        late_multiplier=f"if({on_time_pct} > 0, {late_pct} / {on_time_pct}, 0D)",
        same_state_negative_pct=percent(IS_NEGATIVE, "same_state = 1"),
        cross_state_negative_pct=percent(IS_NEGATIVE, "same_state = 0"),
    )


def monthly_kpis(master: DataFrame) -> DataFrame:
    """Compute orders, revenue, and mean order value and review score per purchase month (null if unknown)."""
    return aggregate(
        filter_delivered(master),
        f"{month_label('order_purchase_timestamp')} AS month",
        orders="count(*)",
        revenue=ROUNDED_REVENUE,
        aov=ROUNDED_AVG_ORDER_VALUE,
        avg_review=ROUNDED_AVG_REVIEW,
    )


def monthly_trend(master: DataFrame) -> DataFrame:
    """Compute monthly orders and revenue from the first purchase to the last, zero-filling missing months."""
    monthly_totals = aggregate(
        _filter_delivered_with_purchase_time(master),
        "12 * year(order_purchase_timestamp) + month(order_purchase_timestamp) - 1 AS busy_month",
        orders="count(*)",
        revenue="coalesce(sum(total_price), 0)",
    )
    # Fill gaps: each month with orders also generates rows for the empty months that follow it.
    spans = derive(
        monthly_totals,
        last_month="coalesce(lead(busy_month) OVER (ORDER BY busy_month) - 1, busy_month)",
    )
    return project(
        derive(spans, month="explode(sequence(busy_month, last_month))"),
        month_end="last_day(make_date(int(month div 12), month % 12 + 1, 1))",
        orders="if(month = busy_month, orders, 0)",
        revenue="if(month = busy_month, revenue, 0)",
    )


def purchase_time_patterns(master: DataFrame) -> DataFrame:
    """Count orders by hour of day and by weekday. Hours without orders are omitted; such weekdays get a null count."""
    purchases = _filter_delivered_with_purchase_time(master).selectExpr(
        """stack(2, 'hour', hour(order_purchase_timestamp), 'weekday', weekday(order_purchase_timestamp))
           AS (dimension, slot)""",
        "1 AS orders",
    )
    weekdays = project(
        master.sparkSession.range(7, numPartitions=1),
        dimension="'weekday'",
        slot="int(id)",
    )
    return aggregate(
        purchases.unionByName(weekdays, allowMissingColumns=True),
        "dimension",
        "slot",
        day_name=f"if(dimension = 'weekday', get({string_array(DAY_NAMES)}, slot), NULL)",
        orders="sum(orders)",
    )


def value_distribution(master: DataFrame, column: str) -> DataFrame:
    """Return the count and percentage of delivered rows per non-null value of a low-cardinality column."""
    counts = aggregate(
        filter_delivered(master).filter(f"{column} IS NOT NULL"),
        column,
        orders="count(*)",
    )
    return derive(counts, share_pct="100D * orders / sum(orders) OVER ()")


def payment_method_kpis(master: DataFrame) -> DataFrame:
    """Compute order count and mean order value, review score and installments per primary payment type."""
    return aggregate(
        filter_reviewed(master),
        "payment_type",
        orders="count(*)",
        avg_order_value=ROUNDED_AVG_ORDER_VALUE,
        avg_review=ROUNDED_AVG_REVIEW,
        avg_installments="round(avg(payment_installments), 2)",
    )


def review_by_installments(master: DataFrame, min_orders: int = 50) -> DataFrame:
    """Compute the mean review score for each installment plan with at least `min_orders` orders."""
    plans = aggregate(
        filter_reviewed(master),
        "payment_installments",
        orders="count(*)",
        avg_review="avg(review_score)",
    )
    return plans.filter(f"payment_installments IS NOT NULL AND orders >= {min_orders}")


def correlations(
    master: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows with no missing values; constant columns yield null."""
    complete_rows = materialize(
        project(
            filter_delivered(master), **{name: f"double({name})" for name in columns}
        )
    ).dropna()
    # Detect constant columns by comparing min and max; their computed standard deviation may not be exactly 0.
    varying_cols_expr = array_of(
        (f"if(min({name}) < max({name}), '{name}', NULL)" for name in columns), "string"
    )
    row_count, varying_cols = aggregate(
        complete_rows, size="count(*)", names=f"array_compact({varying_cols_expr})"
    ).first()
    coefficients = {}
    if len(varying_cols) > 1:
        vectors = complete_rows.select(
            array_to_vector(array(*varying_cols)).alias("measures")
        )
        matrix = Correlation.corr(vectors, "measures").first()[0].toArray()
        coefficients = dict(
            zip(
                itertools.product(varying_cols, varying_cols),
                matrix.ravel().tolist(),
                strict=True,
            )
        )
    pairs = itertools.combinations(columns, 2)
    return create_small_table(
        master.sparkSession,
        [
            (col_a, col_b, coefficients.get((col_a, col_b)), row_count)
            for col_b, col_a in pairs
        ],
        "column_a string, column_b string, correlation double, row_count bigint",
    ).replace(math.nan, None, ["correlation"])


def _filter_delivered_with_purchase_time(master: DataFrame) -> DataFrame:
    return filter_delivered(master).filter("order_purchase_timestamp IS NOT NULL")
