-- Where each order's buyer and primary seller are.
-- uses: enriched_orders
SELECT order_id, seller_id, customer_lat, customer_lng, seller_lat, seller_lng,
       seller_customer_distance_km, same_state
FROM enriched_orders
