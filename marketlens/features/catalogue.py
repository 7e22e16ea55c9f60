"""Feature names and default values."""

LABEL = "is_negative_review"
UNKNOWN = "unknown"

# Numeric features in canonical order, mapped to the default used for missing values at scoring time.
FEATURE_DEFAULTS = {
    "delivery_time_days": 12,
    "estimated_delivery_days": 24,
    "delivery_delta_days": -5,
    "is_late": 0,
    "order_item_count": 1,
    "total_price": 120,
    "total_freight": 20,
    "freight_ratio": 0.17,
    "avg_item_price": 120,
    "payment_installments": 3,
    "payment_methods_count": 1,
    "product_weight_g": 1500,
    "product_length_cm": 30,
    "product_height_cm": 10,
    "product_width_cm": 20,
    "product_photos_qty": 2,
    "product_description_length": 600,
    "seller_avg_review": 4,
    "seller_order_count": 50,
    "seller_avg_delivery_time": 12,
    "seller_negative_pct": 0.1,
    "seller_customer_distance_km": 500,
    "same_state": 0,
    "purchase_hour": 14,
    "purchase_dayofweek": 2,
    "purchase_month": 6,
    "is_weekend": 0,
}
NUMERIC_FEATURES = tuple(FEATURE_DEFAULTS)

ONE_HOT_FEATURE = "payment_type"
INDICATOR_PREFIX = f"{ONE_HOT_FEATURE}_"
TARGET_ENCODED_FEATURES = ("product_category", "customer_state", "seller_state")
CATEGORICAL_FEATURES = (ONE_HOT_FEATURE, *TARGET_ENCODED_FEATURES)

# Master table parts required for the numeric features and for the full feature set.
NUMERIC_PARTS = ("payments", "products", "geo")
FEATURE_PARTS = (*NUMERIC_PARTS, "translation")
