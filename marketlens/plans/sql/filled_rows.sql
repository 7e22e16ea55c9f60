-- The model inputs with gaps filled, and each row's side of the cut-off date.
-- uses: reviewed_rows, seller_records
WITH inputs AS (
    SELECT order_id, is_negative_review, split,
           delivery_time_days, estimated_delivery_days, delivery_delta_days, is_late,
           order_item_count, total_price, total_freight, freight_ratio, avg_item_price,
           payment_installments, payment_methods_count,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           product_photos_qty, product_description_length,
           seller_avg_review, seller_order_count, seller_avg_delivery_time, seller_negative_pct,
           seller_customer_distance_km, same_state,
           hour(order_purchase_timestamp) AS purchase_hour,
           isodow(order_purchase_timestamp) - 1 AS purchase_dayofweek,
           month(order_purchase_timestamp) AS purchase_month,
           coalesce(purchase_dayofweek >= 5, false)::INT AS is_weekend,
           {'payment_type': coalesce(payment_type, 'unknown'),
            'product_category': coalesce(product_category, 'unknown'),
            'customer_state': coalesce(customer_state, 'unknown'),
            'seller_state': coalesce(seller_state, 'unknown')} AS levels
    FROM reviewed_rows
    LEFT JOIN seller_records USING (seller_id)
)
SELECT order_id, is_negative_review, split,
       coalesce(COLUMNS(* EXCLUDE (order_id, is_negative_review, split, levels))::DOUBLE,
                median(COLUMNS(* EXCLUDE (order_id, is_negative_review, split, levels))::DOUBLE) OVER (), 0),
       levels.*
FROM inputs
