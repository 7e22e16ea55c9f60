-- The scored reviews of delivered orders that have a seller.
-- uses: timed_orders, order_item_rollup
SELECT seller_id, review_score, review_answer_timestamp, delivery_time_days
FROM order_reviews
JOIN timed_orders USING (order_id)
JOIN order_item_rollup USING (order_id)
WHERE order_status = 'delivered' AND review_score IS NOT NULL AND seller_id IS NOT NULL
