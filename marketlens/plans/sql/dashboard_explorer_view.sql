-- The explorer's charts for one state and date range.
-- uses: delivered_rows
WITH chosen AS (
    SELECT *, date_trunc('month', order_purchase_timestamp) AS month
    FROM delivered_rows
    WHERE customer_state = 'SP' AND order_purchase_timestamp::DATE BETWEEN '2023-02-01' AND '2024-06-30'
)
SELECT 'total' AS panel, 'all' AS label, count(*) AS orders, NULL::DOUBLE AS amount FROM chosen
UNION ALL
SELECT 'month', strftime(month, '%Y-%m'), count(order_id), coalesce(sum(total_price), 0)
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM chosen)
LEFT JOIN chosen USING (month) GROUP BY month
UNION ALL
SELECT 'score', review_score::VARCHAR, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM chosen WHERE review_score IS NOT NULL GROUP BY review_score
UNION ALL
SELECT 'payment', payment_type, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM chosen WHERE payment_type IS NOT NULL GROUP BY payment_type
UNION ALL
SELECT unnest(['delta_q1', 'delta_median', 'delta_q3']), review_score::VARCHAR, count(*),
       unnest(quantile_cont(delivery_delta_days, [0.25, 0.5, 0.75]))
FROM chosen WHERE review_score IS NOT NULL AND delivery_delta_days IS NOT NULL GROUP BY review_score
UNION ALL
SELECT 'hour', hour(order_purchase_timestamp)::VARCHAR, count(*), NULL FROM chosen GROUP BY 2
UNION ALL
SELECT 'weekday', name, nullif(count(order_id), 0), NULL
FROM unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) week(name)
LEFT JOIN chosen ON strftime(order_purchase_timestamp, '%a') = name GROUP BY name
