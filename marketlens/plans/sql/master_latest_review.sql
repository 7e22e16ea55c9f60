-- The master table at one row per order.
-- uses: master_orders_build, latest_reviews
SELECT DISTINCT ON (m.order_id)
       m.* REPLACE (r.review_score AS review_score, r.review_comment_message AS review_comment_message),
       r.review_id, r.review_answer_timestamp, coalesce(r.review_count, 0) AS review_count
FROM master_orders_build m
LEFT JOIN latest_reviews r ON r.order_id = m.order_id
