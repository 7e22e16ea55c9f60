"""Aggregations that reduce the raw tables to one row per join key."""

from typing import Literal

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, derive
from marketlens.functions.text import to_title_case
from marketlens.operators.joins import lookup_join

# How to select an order's primary product, seller or payment type: the first non-null value by
# line number, or the minimum value.
PrimaryStrategy = Literal["first", "smallest"]

# Selects an order's latest review by comparing these columns left to right; nulls sort lowest.
LATEST_REVIEW = "max(struct(review_answer_timestamp, review_id, review_score, review_comment_message))"


def item_rollup(items: DataFrame, primary: PrimaryStrategy = "first") -> DataFrame:
    """Aggregate items per order: item count, totals, freight ratio, and primary product and seller."""
    return aggregate(
        items,
        "order_id",
        order_item_count="max(order_item_id)",
        total_price="sum(price)",
        total_freight="sum(freight_value)",
        avg_item_price="avg(price)",
        freight_ratio="try_divide(sum(freight_value), sum(price))",
        product_id=_primary_value_expr("product_id", "order_item_id", primary),
        seller_id=_primary_value_expr("seller_id", "order_item_id", primary),
    )


def payment_rollup(
    payments: DataFrame, primary: PrimaryStrategy = "first"
) -> DataFrame:
    """Aggregate payments per order: total paid, maximum installments, primary type and number of methods."""
    return aggregate(
        payments,
        "order_id",
        total_payment_value="sum(payment_value)",
        payment_installments="max(payment_installments)",
        payment_type=_primary_value_expr("payment_type", "payment_sequential", primary),
        payment_methods_count="max(payment_sequential)",
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review and `review_count` for each order."""
    per_order = aggregate(
        reviews, "order_id", latest=LATEST_REVIEW, review_count="count(*)"
    )
    return per_order.select("order_id", "latest.*", "review_count")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates and the lexicographically smallest city and state for each zip prefix."""
    return aggregate(
        geolocation.filter("geolocation_zip_code_prefix IS NOT NULL"),
        "geolocation_zip_code_prefix",
        geolocation_lat="avg(geolocation_lat)",
        geolocation_lng="avg(geolocation_lng)",
        geolocation_city="min(geolocation_city)",
        geolocation_state="min(geolocation_state)",
        sightings="count(*)",
    )


def with_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add a title-cased English `product_category`, falling back to the source name, and a `translated` flag."""
    english_col = "product_category_name_english"
    category_lookup = derive(translation, **{english_col: to_title_case(english_col)})
    return derive(
        lookup_join(
            products, category_lookup, "product_category_name", spread_by="product_id"
        ),
        product_category=f"coalesce({english_col}, {to_title_case('product_category_name')})",
        translated=f"{english_col} IS NOT NULL",
    ).drop(english_col)


def _primary_value_expr(
    column: str, line_number_col: str, primary: PrimaryStrategy
) -> str:
    if primary == "smallest":
        return f"min({column})"
    if primary == "first":
        return f"(min(struct({line_number_col}, {column})) FILTER (WHERE {column} IS NOT NULL)).{column}"
    raise ValueError(f"The primary value is 'first' or 'smallest', not {primary!r}")
