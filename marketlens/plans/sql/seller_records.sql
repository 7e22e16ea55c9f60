-- Each seller's overall track record, to four decimals.
-- uses: reviewed_rows
SELECT seller_id,
       count(*) AS seller_order_count,
       round(avg(review_score)::DECIMAL(30, 11), 4)::DOUBLE AS seller_avg_review,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 4)::DOUBLE AS seller_avg_delivery_time,
       round(avg(is_negative_review)::DECIMAL(30, 11), 4)::DOUBLE AS seller_negative_pct
FROM reviewed_rows
WHERE seller_id IS NOT NULL
GROUP BY 1
