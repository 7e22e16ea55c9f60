"""Streaming jobs. Each resumes from its checkpoint when restarted with the same `out_dir`.

Without an `interval`, a job processes all available data and returns its output table. With a trigger
interval such as '1 minute', it keeps polling until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.models.store import BEST_MODEL, load_model
from marketlens.plans.inputs import load_orders, resolve_output_folder
from marketlens.streaming import requests, reviews
from marketlens.streaming.runner import read_table_stream
from marketlens.streaming.upserts import UpsertTable


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Score incoming requests, queue high-risk orders for support and quarantine invalid records."""
    output_path = f"{resolve_output_folder(spark, out_dir, 'request_scoring_stream')}/scored_requests"
    request_stream = read_table_stream(spark, data_dir, "scoring_requests")
    requests.start_scoring(
        request_stream, load_model(spark, data_dir, model_name), output_path, interval
    ).awaitTermination()
    return requests.read_route(spark, output_path, requests.RESULTS)


def daily_risk_tiers_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Incrementally update the daily counts of single requests by risk tier."""
    output_dir = resolve_output_folder(spark, out_dir, "daily_risk_tiers_stream")
    table = UpsertTable(spark, f"{output_dir}/daily_risk_tiers", ["day", "outcome"])
    request_stream = read_table_stream(spark, data_dir, "scoring_requests")
    requests.start_daily_tiers(
        request_stream, load_model(spark, data_dir, model_name), table, interval
    ).awaitTermination()
    return table.read()


def master_review_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming reviews into the order table, keeping the latest review per order."""
    output_dir = resolve_output_folder(spark, out_dir, "master_review_upsert_stream")
    table = UpsertTable(spark, f"{output_dir}/reviewed_orders", ["order_id"])
    review_stream = read_table_stream(spark, data_dir, "order_reviews")
    reviews.start_review_merge(
        review_stream, load_orders(spark, data_dir, "items"), table, interval
    ).awaitTermination()
    return table.read()


def seller_record_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update per-seller statistics for use in online scoring."""
    table = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'seller_record_stream')}/seller_records",
        ["seller_id"],
    )
    review_stream = read_table_stream(spark, data_dir, "order_reviews")
    reviews.start_seller_records(
        review_stream, load_orders(spark, data_dir, "items"), table, interval
    ).awaitTermination()
    return table.read().select(*reviews.SELLER_RECORD_COLUMNS)
