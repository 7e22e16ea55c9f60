-- The order table after all reviews.
-- uses: timed_orders, order_item_rollup, latest_reviews
SELECT order_id, order_status, seller_id, total_price, is_late,
       review_id, review_score, review_comment_message, review_answer_timestamp,
       coalesce(review_count, 0) AS review_count
FROM timed_orders
LEFT JOIN order_item_rollup USING (order_id)
LEFT JOIN latest_reviews USING (order_id)
