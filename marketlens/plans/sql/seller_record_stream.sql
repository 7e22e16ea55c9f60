-- Each seller's track record after all reviews.
-- uses: seller_reviews
SELECT seller_id,
       count(*) AS seller_order_count,
       avg(review_score) AS seller_avg_review,
       avg((review_score <= 2)::INT) AS seller_negative_pct,
       avg(delivery_time_days) AS seller_avg_delivery_time,
       max(review_answer_timestamp) AS last_review_at
FROM seller_reviews
GROUP BY 1
