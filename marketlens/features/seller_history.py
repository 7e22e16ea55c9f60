"""Seller history features, computed over all time or point-in-time as of each purchase."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aggregate, derive, project
from marketlens.functions.measures import IS_DELIVERED, IS_NEGATIVE, IS_SCORED
from marketlens.functions.times import SECONDS_PER_DAY, days_to_seconds
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import running_totals
from marketlens.sources.storage import materialize

# Counts for one scored review: negative (`ones`), non-negative (`zeros`) and stars.
# They are additive, so they can be pre-aggregated per order before computing seller stats.
REVIEW_COUNT_EXPRS = {
    "ones": f"int({IS_NEGATIVE})",
    "zeros": f"int(NOT {IS_NEGATIVE})",
    "stars": "review_score",
}
REVIEW_COUNT_AGGS = {name: f"sum({expr})" for name, expr in REVIEW_COUNT_EXPRS.items()}

# Each row's contribution to the seller totals, from its review counts and delivery time.
_SELLER_TOTAL_INPUTS = {
    "reviews": "ones + zeros",
    "all_stars": "stars",
    "complaints": "ones",
    "timed": "if(delivery_time_days IS NULL, 0, ones + zeros)",
    "seconds": f"coalesce((ones + zeros) * {days_to_seconds('delivery_time_days')}, 0)",
}
SELLER_TOTALS = {name: f"sum({expr})" for name, expr in _SELLER_TOTAL_INPUTS.items()}


def seller_stats_exprs(totals: Mapping[str, str]) -> dict[str, str]:
    """Build the seller stats expressions, given an expression for each of the `SELLER_TOTALS`."""
    return {
        "seller_order_count": totals["reviews"],
        "seller_avg_review": f"try_divide({totals['all_stars']}, {totals['reviews']})",
        "seller_avg_delivery_time": f"try_divide({totals['seconds']}, {SECONDS_PER_DAY}D * {totals['timed']})",
        "seller_negative_pct": f"try_divide({totals['complaints']}, {totals['reviews']})",
    }


# Seller stats as aggregates over the review counts of a seller's delivered orders.
SELLER_STATS_AGGS = seller_stats_exprs(SELLER_TOTALS)


def with_review_counts(scored_df: DataFrame) -> DataFrame:
    """Add the `ones`, `zeros` and `stars` columns for each row's review."""
    return derive(scored_df, **REVIEW_COUNT_EXPRS)


def seller_records(counts_df: DataFrame) -> DataFrame:
    """Compute all-time stats per seller, rounded to four decimals and materialized so the result size is known.

    Using these as features for the same orders leaks their own reviews (target leakage) and
    inflates evaluation metrics. `seller_stats_as_of` avoids this.
    """
    rounded_aggs = {
        name: f"round({measure}, 4)" for name, measure in SELLER_STATS_AGGS.items()
    }
    return materialize(
        aggregate(
            counts_df.filter("seller_id IS NOT NULL"), "seller_id", **rounded_aggs
        )
    )


def with_seller_stats(reviewed_df: DataFrame) -> DataFrame:
    """Join all-time seller stats onto each row; rows without a seller get nulls."""
    df = materialize(reviewed_df)
    return lookup_join(df, seller_records(with_review_counts(df)), "seller_id")


def filter_seller_deliveries(orders_df: DataFrame) -> DataFrame:
    """Return delivered orders that have a seller; only their reviews count towards seller stats."""
    delivered_df = orders_df.filter(f"{IS_DELIVERED} AND seller_id IS NOT NULL")
    return delivered_df.select("order_id", "seller_id", "delivery_time_days")


def seller_stats_as_of(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Compute point-in-time seller stats for each order from reviews answered strictly before its purchase.

    Purchases and reviews are unioned into one timeline per seller and accumulated with running totals.
    This avoids a range join between orders and reviews, and spreads a large seller across many tasks.
    """
    orders_df = materialize(
        orders_df.select(
            "order_id",
            "order_status",
            "seller_id",
            "order_purchase_timestamp",
            "delivery_time_days",
        )
    )
    answered_df = reviews_df.filter(
        f"{IS_SCORED} AND review_answer_timestamp IS NOT NULL"
    )
    counts_df = aggregate(
        answered_df,
        "order_id",
        "review_answer_timestamp AS moment",
        **REVIEW_COUNT_AGGS,
        is_review="true",
    )
    review_events_df = lookup_join(
        counts_df,
        filter_seller_deliveries(orders_df),
        "order_id",
        how="inner",
        keys_like=reviews_df,
    )

    has_keys = "seller_id IS NOT NULL AND moment IS NOT NULL"
    purchases_df = project(
        orders_df, "order_id", "seller_id", moment="order_purchase_timestamp"
    )
    purchase_events_df = derive(
        purchases_df.filter(has_keys),
        **dict.fromkeys(REVIEW_COUNT_EXPRS, "0"),
        is_review="false",
    )
    timeline_df = purchase_events_df.unionByName(
        review_events_df, allowMissingColumns=True
    )
    totals_df = running_totals(
        timeline_df,
        ["seller_id"],
        ["moment", "is_review", "order_id"],
        **_SELLER_TOTAL_INPUTS,
    )
    stats_exprs = seller_stats_exprs({name: name for name in _SELLER_TOTAL_INPUTS})
    stats_df = project(
        totals_df.filter("NOT is_review"), "order_id", "seller_id", **stats_exprs
    )
    return stats_df.unionByName(
        purchases_df.filter(f"NOT ({has_keys})").drop("moment"),
        allowMissingColumns=True,
    )
