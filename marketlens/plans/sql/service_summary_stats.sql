-- The summary block; unscored rows stay in the denominators of the rates.
-- uses: delivered_rows
SELECT count(*) AS total_orders,
       round(sum(total_price), 2) AS total_revenue,
       round(avg(total_price)::DECIMAL(30, 11), 2)::DOUBLE AS avg_order_value,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review_score,
       round(avg(100 * is_negative_review)::DECIMAL(30, 11), 2)::DOUBLE AS negative_review_rate,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 1)::DOUBLE AS avg_delivery_days,
       round(avg(100 * is_late)::DECIMAL(30, 11), 1)::DOUBLE AS late_delivery_rate
FROM delivered_rows
