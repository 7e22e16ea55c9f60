-- Rows before and after each step of the master build, and those that found no partner.
-- uses: enriched_orders, master_orders_build, zip_centroids
WITH zips AS (SELECT geolocation_zip_code_prefix FROM zip_centroids)
SELECT 1 AS step_no, 'reduce_items' AS step, count(*) AS rows_in, count(DISTINCT order_id) AS rows_out,
       NULL::BIGINT AS unmatched
FROM order_items
UNION ALL
SELECT 2, 'reduce_payments', count(*), count(DISTINCT order_id), NULL FROM order_payments
UNION ALL
SELECT 3, 'reduce_geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix), NULL FROM geolocation
UNION ALL
SELECT 4, 'customers', count(*), count(*),
       count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM market_customers))
FROM enriched_orders
UNION ALL
SELECT 5, 'items', count(*), count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items))
FROM enriched_orders
UNION ALL
SELECT 6, 'payments', count(*), count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_payments))
FROM enriched_orders
UNION ALL
SELECT 7, 'reviews', count(DISTINCT order_id), count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_reviews))
FROM master_orders_build
UNION ALL
SELECT 8, 'products', count(*), count(*), count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM products))
FROM master_orders_build
UNION ALL
SELECT 9, 'translation', count(*), count(*),
       count(*) - count(*) FILTER (product_category_name IN (SELECT product_category_name FROM category_translation))
FROM master_orders_build
UNION ALL
SELECT 10, 'sellers', count(*), count(*), count(*) - count(*) FILTER (seller_id IN (SELECT seller_id FROM sellers))
FROM master_orders_build
UNION ALL
SELECT 11, 'customer_geo', count(*), count(*), count(*) - count(*) FILTER (customer_zip_code_prefix IN (FROM zips))
FROM master_orders_build
UNION ALL
SELECT 12, 'seller_geo', count(*), count(*), count(*) - count(*) FILTER (seller_zip_code_prefix IN (FROM zips))
FROM master_orders_build
