"""Denormalized master table: orders joined with their customer, items, payments, reviews, product and seller.

Lookups on potentially skewed keys (customer, product, seller, zip) run on narrow DataFrames. These
are then joined under a single partitioning by order id, so the wide rows are not shuffled again unless
an order has so many reviews that they must be spread across partitions.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from marketlens.analytics.rollups import (
    PrimaryStrategy,
    item_rollup,
    latest_reviews,
    payment_rollup,
    with_english_category,
    zip_centroids,
)
from marketlens.functions.expressions import aggregate, derive, project
from marketlens.functions.geo import haversine_km
from marketlens.functions.measures import IS_DELIVERED, IS_SCORED
from marketlens.functions.times import days_between
from marketlens.operators.joins import fan_out_join, sample_join_keys, lookup_join
from marketlens.operators.sizing import (
    broadcast_if_small,
    is_broadcastable,
    repartition_if_small,
)
from marketlens.sources.csv_files import parse_order_times
from marketlens.sources.schemas import MASTER_COLUMNS
from marketlens.sources.storage import materialize
from marketlens.sources.tables import Tables

# Maps each part that can be joined to orders to the parts that supply its join keys.
PART_DEPENDENCIES = {
    "customers": (),
    "items": (),
    "payments": (),
    "reviews": (),
    "products": ("items",),
    "translation": ("items", "products"),
    "sellers": ("items",),
    "geo": ("customers", "items", "sellers"),
}


def build_master(
    tables: Tables,
    parts: Collection[str] = tuple(PART_DEPENDENCIES),
    *,
    primary: PrimaryStrategy = "first",
    latest_review: bool = False,
) -> DataFrame:
    """Build the master table with one row per order and review, or one per order if `latest_review` is set.

    Spark cannot know that a lookup table's keys are unique, so it cannot eliminate a join even if none
    of its columns is used. Pass only the `parts` a query needs to avoid scanning the other tables.
    """
    df = with_durations(_join_parts(tables, parts, primary, latest_review))
    available_cols = set(df.columns)
    if {"customer_state", "seller_state"} <= available_cols:
        df = derive(df, same_state="if(customer_state = seller_state, 1, 0)")
    if "geo" in parts:
        distance = haversine_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        )
        # Force zero distance within a zip: summation order can make its customer and seller centroids differ slightly.
        is_different_zip = "int(customer_zip_code_prefix != seller_zip_code_prefix)"
        df = derive(df, seller_customer_distance_km=f"{is_different_zip} * {distance}")
    output_cols = [*MASTER_COLUMNS]
    if latest_review:
        df = derive(df, review_count="coalesce(review_count, 0)")
        output_cols += ["review_id", "review_answer_timestamp", "review_count"]
    available_cols = set(df.columns)
    return df.selectExpr(*(name for name in output_cols if name in available_cols))


def with_durations(orders: DataFrame) -> DataFrame:
    """Add the three delivery durations and `is_late`; unknown lateness counts as on time."""
    purchase_col = "order_purchase_timestamp"
    delivery_col = "order_delivered_customer_date"
    estimate_col = "order_estimated_delivery_date"
    return derive(
        orders,
        delivery_time_days=days_between(purchase_col, delivery_col),
        estimated_delivery_days=days_between(purchase_col, estimate_col),
        delivery_delta_days=days_between(estimate_col, delivery_col),
        is_late=f"if({delivery_col} > {estimate_col}, 1, 0)",
    )


def filter_delivered(master: DataFrame) -> DataFrame:
    """Filter to delivered orders, with or without a review."""
    return master.filter(IS_DELIVERED)


def filter_reviewed(master: DataFrame) -> DataFrame:
    """Filter to delivered orders that have a review score."""
    return master.filter(f"{IS_DELIVERED} AND {IS_SCORED}")


def join_audit(tables: Tables) -> DataFrame:
    """Report row counts for each aggregation and join in the build, to expose fan-out and unmatched keys."""
    aggregations = (
        ("reduce_items", "order_items", "order_id"),
        ("reduce_payments", "order_payments", "order_id"),
        ("reduce_geolocation", "geolocation", "geolocation_zip_code_prefix"),
    )
    steps = [
        aggregate(
            tables[table_name],
            step_no=str(step_no),
            step=f"'{step}'",
            rows_in="count(*)",
            rows_out=f"count(DISTINCT {key})",
            unmatched="bigint(NULL)",
        )
        for step_no, (step, table_name, key) in enumerate(aggregations, start=1)
    ]

    # Audit all joins in one pass at order grain. From the review join on, weight each order by its review count.
    per_order = "1"
    per_review = "coalesce(review_count, 1)"
    weights = {
        **dict.fromkeys(("customers", "items", "payments"), (per_order, per_order)),
        "reviews": (per_order, per_review),
        **dict.fromkeys(
            ("products", "translation", "sellers", "customer_geo", "seller_geo"),
            (per_review, per_review),
        ),
    }
    join_structs = ", ".join(
        f"""named_struct('step_no', {step_no}, 'step', '{step}',
                         'rows_in', coalesce(sum({weight_in}), 0), 'rows_out', coalesce(sum({weight_out}), 0),
                         'unmatched', coalesce(sum({weight_out}) FILTER (WHERE found_{step} IS NULL), 0))"""
        for step_no, (step, (weight_in, weight_out)) in enumerate(
            weights.items(), start=len(steps) + 1
        )
    )
    orders = _join_parts(tables, PART_DEPENDENCIES, "first", latest_review=True)
    steps.append(
        aggregate(orders, lookups=f"array({join_structs})").selectExpr(
            "inline(lookups)"
        )
    )
    return reduce(DataFrame.unionByName, steps)


def _join_parts(
    tables: Tables,
    parts: Collection[str],
    primary: PrimaryStrategy,
    latest_review: bool,
) -> DataFrame:
    parts = {
        *parts,
        *(dependency for part in parts for dependency in PART_DEPENDENCIES[part]),
    }
    orders = tables["market_orders"]
    # If every join is a broadcast join there is no shuffle, so parallelism would be limited to the scan's partitions.
    df = parse_order_times(
        repartition_if_small(orders, "order_id") if is_broadcastable(orders) else orders
    )
    centroids = _prepare_centroids(tables["geolocation"]) if "geo" in parts else None
    if "customers" in parts:
        customers = _with_match_flag(tables["market_customers"], "customers")
        if "geo" in parts:
            customers = _with_coordinates(customers, "customer", centroids)
        df = lookup_join(df, customers, "customer_id", spread_by="order_id")
    if "items" in parts:
        df = _join_per_order(
            df, _build_item_details(tables, parts, primary, centroids), "items"
        )
    if "payments" in parts:
        df = _join_per_order(
            df, payment_rollup(tables["order_payments"], primary), "payments"
        )
    if latest_review:
        df = _join_per_order(df, latest_reviews(tables["order_reviews"]), "reviews")
    elif "reviews" in parts:
        df = fan_out_join(df, tables["order_reviews"], "order_id")
    return df


def _build_item_details(
    tables: Tables,
    parts: Collection[str],
    primary: PrimaryStrategy,
    centroids: DataFrame | None,
) -> DataFrame:
    """Aggregate items per order and join the primary product and seller details."""
    items = tables["order_items"]
    df = item_rollup(items, primary)
    if all(
        name in parts and not is_broadcastable(tables[name])
        for name in ("sellers", "products")
    ):
        items = sample_join_keys(items, "seller_id", "product_id")
    if "sellers" in parts:
        sellers = _with_match_flag(tables["sellers"], "sellers")
        if "geo" in parts:
            sellers = _with_coordinates(sellers, "seller", centroids)
        df = lookup_join(
            df, sellers, "seller_id", keys_like=items, spread_by="order_id"
        )
    if "products" in parts:
        products = _with_match_flag(tables["products"], "products")
        if "translation" in parts:
            products = with_english_category(
                products,
                _with_match_flag(tables["category_translation"], "translation"),
            )
        df = lookup_join(
            df, products, "product_id", keys_like=items, spread_by="order_id"
        )
    return df


def _prepare_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute zip centroids, materialized for a large input so that it is scanned once and the result size is known."""
    centroids = zip_centroids(geolocation).select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    return centroids if is_broadcastable(geolocation) else materialize(centroids)


def _with_coordinates(df: DataFrame, role: str, centroids: DataFrame) -> DataFrame:
    """Add zip prefix centroid coordinates to customers or sellers."""
    zip_col = f"{role}_zip_code_prefix"
    source_suffixes = {
        zip_col: "zip_code_prefix",
        f"{role}_lat": "lat",
        f"{role}_lng": "lng",
    }
    coordinates = project(
        centroids,
        **{name: f"geolocation_{suffix}" for name, suffix in source_suffixes.items()},
    )
    return lookup_join(
        df,
        _with_match_flag(coordinates, f"{role}_geo"),
        zip_col,
        spread_by=f"{role}_id",
    )


def _join_per_order(df: DataFrame, per_order: DataFrame, step: str) -> DataFrame:
    return df.join(
        broadcast_if_small(_with_match_flag(per_order, step)), "order_id", "left"
    )


def _with_match_flag(df: DataFrame, step: str) -> DataFrame:
    """Add the flag that `join_audit` uses to detect matched rows. Spark prunes the column when it is unused."""
    return derive(df, **{f"found_{step}": "true"})
