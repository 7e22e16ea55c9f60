-- The overall KPIs.
-- uses: delivered_rows
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       round(sum(total_price), 2) AS total_revenue,
       round(avg(total_price)::DECIMAL(30, 11), 2)::DOUBLE AS avg_order_value,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review_score,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 1)::DOUBLE AS avg_delivery_days
FROM delivered_rows
