-- The choices of the explorer's filters.
-- uses: delivered_rows
SELECT unnest(['state', 'category']) AS filter_name, 0 AS option_no, 'All' AS option_value
UNION ALL
SELECT 'state', (row_number() OVER (ORDER BY customer_state))::INT, customer_state
FROM delivered_rows WHERE customer_state IS NOT NULL GROUP BY customer_state
UNION ALL
SELECT 'category', (row_number() OVER (ORDER BY product_category))::INT, product_category
FROM delivered_rows WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL
SELECT 'date_from', 0, strftime(min(order_purchase_timestamp), '%Y-%m-%d') FROM delivered_rows
UNION ALL
SELECT 'date_to', 0, strftime(max(order_purchase_timestamp), '%Y-%m-%d') FROM delivered_rows
