-- The master rows of delivered orders.
-- uses: master_orders_build
SELECT *, coalesce(review_score <= 2, false)::INT AS is_negative_review
FROM master_orders_build
WHERE order_status = 'delivered'
