-- Items per order; product and seller are each those of the first line that has one.
SELECT order_id,
       max(order_item_id) AS order_item_count,
       sum(price) AS total_price,
       sum(freight_value) AS total_freight,
       avg(price) AS avg_item_price,
       sum(freight_value) / nullif(sum(price), 0) AS freight_ratio,
       first(product_id ORDER BY order_item_id, product_id) FILTER (product_id IS NOT NULL) AS product_id,
       first(seller_id ORDER BY order_item_id, seller_id) FILTER (seller_id IS NOT NULL) AS seller_id
FROM order_items
GROUP BY order_id
