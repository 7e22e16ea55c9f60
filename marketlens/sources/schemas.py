"""Schemas of the input tables and the master table, as ordered mappings of column name to type."""

from collections.abc import Mapping

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The nine marketplace exports. Order timestamps are read as strings and may be unparseable.
RAW_TABLES = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMES, "string"),
    },
    "market_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "double",
        "product_description_length": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Numeric product columns, any of which may be missing from an export.
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
    "product_description_length",
    "product_name_lenght",
)
OPTIONAL_COLUMNS = {"products": PRODUCT_MEASURES}

# Input and log tables of the risk service.
SERVICE_TABLES = {
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        "body": "string",
    },
    "score_log": {
        "order_id": "string",
        "model_name": "string",
        "probability": "double",
    },
    "saved_models": {
        "model_name": "string",
        "feature_names": "array<string>",
        "intercept": "double",
        "coefficients": "array<double>",
        "nodes": "array<struct<tree int, node int, feature string, threshold double,"
        " left_node int, right_node int, leaf_value double, cover bigint>>",
    },
}

TABLES = RAW_TABLES | SERVICE_TABLES

MASTER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIMES, "timestamp_ntz"),
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "bigint",
    "customer_city": "string",
    "customer_state": "string",
    "order_item_count": "int",
    "total_price": "double",
    "total_freight": "double",
    "avg_item_price": "double",
    "product_id": "string",
    "seller_id": "string",
    "freight_ratio": "double",
    "total_payment_value": "double",
    "payment_installments": "int",
    "payment_type": "string",
    "payment_methods_count": "int",
    "review_score": "int",
    "review_comment_message": "string",
    **dict.fromkeys(PRODUCT_MEASURES, "double"),
    "product_category_name": "string",
    "product_category": "string",
    "seller_zip_code_prefix": "bigint",
    "seller_city": "string",
    "seller_state": "string",
    "customer_lat": "double",
    "customer_lng": "double",
    "seller_lat": "double",
    "seller_lng": "double",
    "delivery_time_days": "double",
    "estimated_delivery_days": "double",
    "delivery_delta_days": "double",
    "is_late": "int",
    "seller_customer_distance_km": "double",
    "same_state": "int",
}


def ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
