-- Row counts, key checks, missing dates, fan-out histograms and score shares of the raw tables.
WITH plain(section, item, amount) AS (
    SELECT 'rows', 'market_orders', count(*) FROM market_orders
    UNION ALL SELECT 'rows', 'market_customers', count(*) FROM market_customers
    UNION ALL SELECT 'rows', 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'rows', 'order_payments', count(*) FROM order_payments
    UNION ALL SELECT 'rows', 'order_reviews', count(*) FROM order_reviews
    UNION ALL SELECT 'rows', 'products', count(*) FROM products
    UNION ALL SELECT 'rows', 'sellers', count(*) FROM sellers
    UNION ALL SELECT 'rows', 'geolocation', count(*) FROM geolocation
    UNION ALL
    SELECT 'nulls', 'order_approved_at', count(*) - count(order_approved_at) FROM market_orders
    UNION ALL
    SELECT 'nulls', 'order_delivered_carrier_date', count(*) - count(order_delivered_carrier_date) FROM market_orders
    UNION ALL
    SELECT 'nulls', 'order_delivered_customer_date', count(*) - count(order_delivered_customer_date) FROM market_orders
    UNION ALL
    SELECT 'orders_per_customer', n::VARCHAR, count(*)
    FROM (SELECT count(*) AS n FROM market_orders GROUP BY customer_id) GROUP BY n
    UNION ALL
    SELECT 'items_per_order', n::VARCHAR, count(*)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id) GROUP BY n
    UNION ALL
    SELECT 'methods_per_order', n::VARCHAR, count(*)
    FROM (SELECT count(DISTINCT payment_type) AS n FROM order_payments GROUP BY order_id) GROUP BY n
    UNION ALL
    (SELECT 'rows_per_zip', n::VARCHAR, count(*)
     FROM (SELECT count(*) AS n FROM geolocation GROUP BY geolocation_zip_code_prefix) GROUP BY n ORDER BY n LIMIT 10)
)
SELECT *, NULL::DOUBLE AS pct, NULL::VARCHAR AS status FROM plain
UNION ALL
SELECT 'keys', 'market_customers', count(DISTINCT customer_id) AS n, NULL, if(n = count(*), 'UNIQUE', 'DUPLICATES')
FROM market_customers
UNION ALL
SELECT 'keys', 'market_orders', count(DISTINCT order_id) AS n, NULL, if(n = count(*), 'UNIQUE', 'DUPLICATES')
FROM market_orders
UNION ALL
SELECT 'scores', coalesce(review_score::VARCHAR, 'null'), count(*),
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 11), 1)::DOUBLE, NULL
FROM order_reviews GROUP BY review_score
