"""Incremental updates to order and seller records from the review stream.

The target tables are the only state. Each micro-batch is pre-aggregated to one row per order to
avoid data skew from high-volume orders or sellers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.analytics.rollups import LATEST_REVIEW, latest_reviews
from marketlens.features.seller_history import (
    SELLER_TOTALS,
    REVIEW_COUNT_AGGS,
    seller_stats_exprs,
    filter_seller_deliveries,
)
from marketlens.functions.expressions import aggregate, project
from marketlens.functions.measures import IS_SCORED
from marketlens.sources.schemas import TABLES
from marketlens.sources.storage import create_scratch_folder
from marketlens.sources.tables import create_small_table
from marketlens.streaming.runner import start
from marketlens.streaming.upserts import UpsertTable, estimate_bucket_count

SELLER_RECORD_COLUMNS = (
    *("seller_id", "seller_order_count", "seller_avg_review"),
    *("seller_negative_pct", "seller_avg_delivery_time", "last_review_at"),
)

# Rough estimate, used only to choose the seller table's bucket count.
_ORDERS_PER_SELLER = 16
_ORDER_COLUMNS = ("order_status", "seller_id", "total_price", "is_late")
_REVIEW_COLUMNS = {
    name: dtype for name, dtype in TABLES["order_reviews"].items() if name != "order_id"
}


def start_review_merge(
    reviews: DataFrame,
    orders: DataFrame,
    table: UpsertTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each order's latest review and review count into the table, ignoring unknown orders."""
    null_review_exprs = {
        name: f"CAST(NULL AS {dtype})" for name, dtype in _REVIEW_COLUMNS.items()
    }
    table.create_if_missing(
        project(
            orders, "order_id", *_ORDER_COLUMNS, **null_review_exprs, review_count="0L"
        )
    )
    merge_exprs = {
        **{name: f"max({name})" for name in _ORDER_COLUMNS},
        **{name: f"{LATEST_REVIEW}.{name}" for name in _REVIEW_COLUMNS},
        "review_count": "sum(review_count)",
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(latest_reviews(batch_df), batch_id, merge_exprs, insert=False)

    return start(
        table.spark,
        reviews.writeStream.foreachBatch(merge_batch),
        table.location,
        interval,
    )


def start_seller_records(
    reviews: DataFrame,
    orders: DataFrame,
    table: UpsertTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each seller's statistics, along with the exact running totals needed for incremental updates."""
    # Materialise deliveries once, bucketed by key, to avoid re-aggregating all items in every batch.
    deliveries_table = UpsertTable(
        table.spark, f"{create_scratch_folder(table.spark)}/deliveries", ["order_id"]
    )
    deliveries_table.create_if_missing(filter_seller_deliveries(orders))
    last_review_agg = {"last_review_at": "max(last_review_at)"}
    total_aggs = {name: f"sum({name})" for name in SELLER_TOTALS}
    merge_exprs = seller_stats_exprs(total_aggs) | total_aggs | last_review_agg

    def aggregate_by_seller(batch_df: DataFrame) -> DataFrame:
        scored_df = batch_df.filter(IS_SCORED)
        review_counts_df = aggregate(
            scored_df,
            "order_id",
            **REVIEW_COUNT_AGGS,
            last_review_at="max(review_answer_timestamp)",
        )
        delivered_df = review_counts_df.join(
            deliveries_table.read_near(scored_df), "order_id"
        )
        return aggregate(delivered_df, "seller_id", **SELLER_TOTALS, **last_review_agg)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(aggregate_by_seller(batch_df), batch_id, merge_exprs, insert=True)

    empty_reviews_df = create_small_table(table.spark, [], reviews.schema.toDDL())
    num_buckets = math.ceil(estimate_bucket_count(orders) / _ORDERS_PER_SELLER)
    table.create_if_missing(
        aggregate(aggregate_by_seller(empty_reviews_df), "seller_id", **merge_exprs),
        num_buckets,
    )
    return start(
        table.spark,
        reviews.writeStream.foreachBatch(merge_batch),
        table.location,
        interval,
    )
