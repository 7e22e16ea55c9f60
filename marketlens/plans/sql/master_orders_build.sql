-- The master table: each order once per review, and once if it has none.
-- uses: enriched_orders
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       order_item_count, total_price, total_freight, avg_item_price, product_id, seller_id, freight_ratio,
       total_payment_value, payment_installments, payment_type, payment_methods_count,
       review_score, review_comment_message,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty,
       product_description_length, product_name_lenght, product_category_name, product_category,
       seller_zip_code_prefix, seller_city, seller_state, customer_lat, customer_lng, seller_lat, seller_lng,
       delivery_time_days, estimated_delivery_days, delivery_delta_days, is_late,
       seller_customer_distance_km, same_state
FROM enriched_orders
LEFT JOIN order_reviews USING (order_id)
