-- Orders per hour that occurs and per weekday.
-- uses: delivered_rows
SELECT 'hour' AS dimension, hour(order_purchase_timestamp)::INT AS slot, NULL::VARCHAR AS day_name, count(*) AS orders
FROM delivered_rows
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'weekday', slot::INT, dayname(DATE '2024-01-01' + slot::INT), nullif(count(order_id), 0)
FROM range(7) week(slot)
LEFT JOIN delivered_rows ON isodow(order_purchase_timestamp) - 1 = slot
GROUP BY slot
