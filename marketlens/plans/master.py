"""Jobs that build the master table, its variants and its intermediate tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.analytics import rollups
from marketlens.analytics.master import build_master, join_audit
from marketlens.plans.inputs import MASTER_TABLE, load_orders, resolve_output_folder
from marketlens.sources.csv_files import (
    FileNames,
    export_master,
    load_raw_tables,
    read_master_export,
)
from marketlens.sources.schemas import ORDER_TIMES, PRODUCT_MEASURES
from marketlens.sources.storage import publish
from marketlens.sources.tables import TableFolder, Tables, read_table

log = logging.getLogger(__name__)

_COORDINATES = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")

# Columns exposed to SQL users; excludes lookup keys, translations and distances.
_MIN_VARIANT_COLUMNS = (
    *("order_id", "order_status", *ORDER_TIMES),
    *(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    *(
        "order_item_count",
        "total_price",
        "total_freight",
        "avg_item_price",
        "freight_ratio",
    ),
    *(
        "total_payment_value",
        "payment_installments",
        "payment_type",
        "payment_methods_count",
    ),
    *("review_score", "review_comment_message"),
    *(
        "product_category_name",
        *(name for name in PRODUCT_MEASURES if name != "product_name_lenght"),
    ),
    *("seller_zip_code_prefix", "seller_city", "seller_state"),
    *(
        *_COORDINATES,
        "same_state",
        "delivery_time_days",
        "delivery_delta_days",
        "is_late",
    ),
)


def master_orders_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the master table from the raw Parquet tables, publish it and return the published table."""
    return _store_master(
        TableFolder(spark, data_dir),
        resolve_output_folder(spark, out_dir, "master_orders_build"),
    )


def master_orders_from_csv(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    file_names: FileNames = None,
) -> DataFrame:
    """Build the master table from the raw CSV exports, publish it and return the published table."""
    tables = load_raw_tables(spark, raw_dir, file_names)
    return _store_master(
        tables, resolve_output_folder(spark, out_dir, "master_orders_from_csv")
    )


def master_orders_min_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table using each order's minimum product ID, seller ID and payment type as primary."""
    parts = ("payments", "reviews", "products", "geo")
    return build_master(
        TableFolder(spark, data_dir), parts, primary="smallest"
    ).selectExpr(*_MIN_VARIANT_COLUMNS)


def master_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table with exactly one row per order, keeping the latest review."""
    return build_master(TableFolder(spark, data_dir), latest_review=True)


def master_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unmatched rows at each of the twelve steps of the master build."""
    return join_audit(TableFolder(spark, data_dir))


def master_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the master table to CSV for other tools, then read the export back."""
    export_path = f"{resolve_output_folder(spark, out_dir, 'master_csv_round_trip')}/master_orders_csv"
    export_master(build_master(TableFolder(spark, data_dir)), export_path)
    return read_master_export(spark, export_path)


def order_delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's five timestamps (null if unparseable), durations and lateness."""
    return load_orders(spark, data_dir).drop("customer_id", "order_status")


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, city and state for each zip code prefix."""
    return rollups.zip_centroids(read_table(spark, data_dir, "geolocation"))


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item count, item totals, and primary product and seller."""
    return rollups.item_rollup(read_table(spark, data_dir, "order_items"))


def order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment total, maximum installment count and primary payment type."""
    return rollups.payment_rollup(read_table(spark, data_dir, "order_payments"))


def product_category_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's display category and a flag for whether an English translation was found."""
    tables = TableFolder(spark, data_dir)
    products_df = rollups.with_english_category(
        tables["products"], tables["category_translation"]
    )
    return products_df.select(
        "product_id", "product_category_name", "product_category", "translated"
    )


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each order's customer and primary seller, and the distance between them."""
    orders_df = load_orders(spark, data_dir, "geo")
    return orders_df.select(
        "order_id",
        "seller_id",
        *_COORDINATES,
        "seller_customer_distance_km",
        "same_state",
    )


def _store_master(tables: Tables, out_dir: str) -> DataFrame:
    master_df = publish(build_master(tables), f"{out_dir}/{MASTER_TABLE}")
    log.info(
        "The master table has %d rows and the columns %s",
        master_df.count(),
        ", ".join(master_df.columns),
    )
    return master_df
