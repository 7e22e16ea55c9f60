-- Delivery figures per review score.
-- uses: reviewed_rows
SELECT review_score,
       count(*) AS order_count,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 1)::DOUBLE AS avg_delivery_days,
       round(avg(delivery_delta_days)::DECIMAL(30, 11), 1)::DOUBLE AS avg_delta_days,
       round(avg(100 * is_late)::DECIMAL(30, 11), 1)::DOUBLE AS pct_late,
       count(*) FILTER (dated) AS dated_count,
       round((avg(delivery_time_days) FILTER (dated))::DECIMAL(30, 11), 2)::DOUBLE AS dated_avg_delivery,
       round((avg(delivery_delta_days) FILTER (dated))::DECIMAL(30, 11), 2)::DOUBLE AS dated_avg_delta,
       round((avg(is_late) FILTER (dated))::DECIMAL(30, 11), 2)::DOUBLE AS dated_late_share
FROM (SELECT *, delivery_time_days + delivery_delta_days IS NOT NULL AS dated FROM reviewed_rows)
GROUP BY 1
