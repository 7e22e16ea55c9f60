-- Orders and revenue of every month from the first purchase to the last.
-- uses: delivered_rows
WITH purchases AS (SELECT date_trunc('month', order_purchase_timestamp) AS month, total_price FROM delivered_rows),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM purchases)
SELECT last_day(c.month) AS month_end, count(p.month) AS orders, coalesce(sum(total_price), 0) AS revenue
FROM calendar c
LEFT JOIN purchases p ON p.month = c.month
GROUP BY 1
