-- Reviewed deliveries within a state and across states.
-- uses: reviewed_rows
SELECT if(same_state = 1, 'Same State', 'Cross State') AS delivery_type,
       count(*) AS orders,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 1)::DOUBLE AS avg_delivery_days,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review,
       round(avg(100 * is_negative_review)::DECIMAL(30, 11), 1)::DOUBLE AS pct_negative
FROM reviewed_rows
GROUP BY 1
