-- The negative reviews of the worst tenth of sellers, with and without a minimum volume.
-- uses: seller_performance
WITH minimums(min_orders) AS (VALUES (0), (10)),
eligible AS (
    SELECT min_orders, negative_count,
           row_number() OVER (PARTITION BY min_orders ORDER BY avg_review, seller_id)
               <= count(*) OVER (PARTITION BY min_orders) // 10 AS is_worst
    FROM minimums
    JOIN seller_performance ON order_count >= min_orders
)
SELECT *, 100 * worst_negatives / nullif(total_negatives, 0) AS share_pct
FROM (
    SELECT min_orders,
           count(is_worst) AS eligible_sellers,
           count(*) FILTER (is_worst) AS worst_sellers,
           coalesce(sum(negative_count) FILTER (is_worst), 0)::BIGINT AS worst_negatives,
           (SELECT coalesce(sum(negative_count), 0)::BIGINT FROM seller_performance) AS total_negatives
    FROM minimums
    LEFT JOIN eligible USING (min_orders)
    GROUP BY 1
)
