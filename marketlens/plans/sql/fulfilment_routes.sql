-- Reviewed deliveries by seller state and customer state, against local delivery in the customer's state.
-- uses: reviewed_rows
WITH routes AS (
    SELECT seller_state, customer_state, count(*) AS orders,
           avg(100 * is_negative_review) AS negative_pct, avg(delivery_time_days) AS avg_delivery_days
    FROM reviewed_rows
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY 1, 2
)
SELECT r.seller_state, r.customer_state,
       row_number() OVER (ORDER BY r.orders DESC, r.seller_state, r.customer_state)::INTEGER AS route_rank,
       r.orders, r.negative_pct, r.avg_delivery_days,
       home.avg_delivery_days AS local_delivery_days, r.avg_delivery_days - home.avg_delivery_days AS extra_days
FROM routes r
LEFT JOIN routes home ON home.seller_state = r.customer_state AND home.customer_state = r.customer_state
