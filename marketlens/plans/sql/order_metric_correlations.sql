-- Pearson's coefficient of each pair of thirteen measures, over the rows that have them all.
-- uses: delivered_rows
WITH measures AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['review_score', 'delivery_time_days', 'delivery_delta_days', 'is_late', 'total_price',
                  'total_freight', 'freight_ratio', 'order_item_count', 'payment_installments',
                  'seller_customer_distance_km', 'same_state', 'product_weight_g', 'product_photos_qty'] AS names)
),
complete AS (
    SELECT [review_score, delivery_time_days, delivery_delta_days, is_late, total_price,
            total_freight, freight_ratio, order_item_count, payment_installments,
            seller_customer_distance_km, same_state, product_weight_g, product_photos_qty] AS v
    FROM delivered_rows
    WHERE list_count(v) = 13
)
SELECT a.name AS column_a, b.name AS column_b,
       nullif(corr(v[a.place], v[b.place]), 'NaN'::DOUBLE) AS correlation, count(v) AS row_count
FROM measures a
JOIN measures b ON b.place < a.place
LEFT JOIN complete ON true
GROUP BY 1, 2
