-- The headline figures and the effect of late delivery.
-- uses: delivered_rows
SELECT (SELECT count(*) FROM master_orders_build) AS master_rows,
       count(*) AS delivered_rows,
       sum(total_price) AS total_revenue,
       avg(total_price) AS avg_order_value,
       count(DISTINCT customer_unique_id) AS unique_customers,
       100 * avg((review_score <= 2)::INT) AS negative_pct,
       100 * avg((review_score <= 2)::INT)
           FILTER (delivery_time_days IS NOT NULL AND delivery_delta_days > 0) AS late_negative_pct,
       100 * avg((review_score <= 2)::INT)
           FILTER (delivery_time_days IS NOT NULL AND delivery_delta_days <= 0) AS ontime_negative_pct,
       late_negative_pct / nullif(ontime_negative_pct, 0) AS late_multiplier
FROM delivered_rows
