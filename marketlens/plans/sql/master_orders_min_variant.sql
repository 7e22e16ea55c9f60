-- The master table with each order's smallest product, seller and payment type as the primary ones.
-- uses: master_orders_build, zip_centroids
SELECT m.order_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       order_item_count, total_price, total_freight, avg_item_price, freight_ratio,
       total_payment_value, payment_installments, pay.payment_type, payment_methods_count,
       review_score, review_comment_message,
       p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm, p.product_photos_qty, p.product_description_length,
       s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       customer_lat, customer_lng, z.geolocation_lat AS seller_lat, z.geolocation_lng AS seller_lng,
       coalesce(customer_state = s.seller_state, false)::INT AS same_state,
       delivery_time_days, delivery_delta_days, is_late
FROM master_orders_build m
LEFT JOIN (SELECT order_id, min(product_id) AS product_id, min(seller_id) AS seller_id
           FROM order_items GROUP BY ALL) i ON i.order_id = m.order_id
LEFT JOIN (SELECT order_id, min(payment_type) AS payment_type
           FROM order_payments GROUP BY ALL) pay ON pay.order_id = m.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN zip_centroids z ON z.geolocation_zip_code_prefix = s.seller_zip_code_prefix
