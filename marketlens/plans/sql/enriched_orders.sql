-- One row per order with every master column except the review's.
-- uses: timed_orders, order_item_rollup, order_payment_rollup, product_category_english, zip_centroids
SELECT o.*, c.* EXCLUDE (customer_id), i.* EXCLUDE (order_id), pay.* EXCLUDE (order_id),
       p.* EXCLUDE (product_id), e.product_category, s.* EXCLUDE (seller_id),
       cz.geolocation_lat AS customer_lat, cz.geolocation_lng AS customer_lng,
       sz.geolocation_lat AS seller_lat, sz.geolocation_lng AS seller_lng,
       if(customer_lat + customer_lng + seller_lat + seller_lng IS NULL, NULL, 2 * 6371 * asin(sqrt(least(1,
           sin(radians(customer_lat - seller_lat) / 2) ** 2
           + cos(radians(customer_lat)) * cos(radians(seller_lat)) * sin(radians(customer_lng - seller_lng) / 2) ** 2
       )))) AS seller_customer_distance_km,
       coalesce(c.customer_state = s.seller_state, false)::INT AS same_state
FROM timed_orders o
LEFT JOIN market_customers c ON c.customer_id = o.customer_id
LEFT JOIN order_item_rollup i ON i.order_id = o.order_id
LEFT JOIN order_payment_rollup pay ON pay.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_category_english e ON e.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN zip_centroids cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN zip_centroids sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix
