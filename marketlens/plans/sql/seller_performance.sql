-- Each primary seller's review record.
-- uses: reviewed_rows
SELECT seller_id,
       count(*) AS order_count,
       avg(review_score) AS avg_review,
       count(*) FILTER (review_score <= 2) AS negative_count,
       avg(delivery_time_days) AS avg_delivery,
       order_count >= 10 AS is_active,
       avg_review < 3.5 AS below_threshold
FROM reviewed_rows
WHERE seller_id IS NOT NULL
GROUP BY 1
