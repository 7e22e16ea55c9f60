-- Orders over five days late, and whether the alert precedes their first review.
-- uses: timed_orders
SELECT order_id, customer_id, delivery_delta_days,
       order_estimated_delivery_date + INTERVAL 5 DAY AS alert_at,
       first_review_at,
       first_review_at IS NULL OR first_review_at > alert_at AS before_review
FROM timed_orders
LEFT JOIN (SELECT order_id, min(review_answer_timestamp) AS first_review_at
           FROM order_reviews GROUP BY 1) USING (order_id)
WHERE delivery_delta_days > 5
