-- The rows to model, with their label and calendar features.
-- uses: reviewed_rows
SELECT order_id, review_score, is_negative_review,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
       month(order_purchase_timestamp)::INT AS purchase_month,
       coalesce(purchase_dayofweek >= 5, false)::INT AS is_weekend
FROM reviewed_rows
