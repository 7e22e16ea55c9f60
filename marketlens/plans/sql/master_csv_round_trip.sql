-- The master table after a trip through CSV, which turns only empty strings into nulls.
-- uses: master_orders_build
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(order_status, '') AS order_status,
    nullif(customer_unique_id, '') AS customer_unique_id,
    nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    nullif(payment_type, '') AS payment_type,
    nullif(review_comment_message, '') AS review_comment_message,
    nullif(product_category_name, '') AS product_category_name,
    nullif(product_category, '') AS product_category,
    nullif(seller_city, '') AS seller_city,
    nullif(seller_state, '') AS seller_state
)
FROM master_orders_build
