-- Each order with its seller's record from the reviews answered before the purchase.
-- uses: seller_reviews
SELECT o.order_id, i.seller_id,
       if(i.seller_id IS NULL OR o.order_purchase_timestamp IS NULL, NULL, count(r.review_score))
           AS seller_order_count,
       avg(r.review_score) AS seller_avg_review,
       avg(r.delivery_time_days) AS seller_avg_delivery_time,
       avg((r.review_score <= 2)::INT) AS seller_negative_pct
FROM timed_orders o
LEFT JOIN order_item_rollup i ON i.order_id = o.order_id
LEFT JOIN seller_reviews r ON r.seller_id = i.seller_id AND r.review_answer_timestamp < o.order_purchase_timestamp
GROUP BY o.order_id, i.seller_id, o.order_purchase_timestamp
