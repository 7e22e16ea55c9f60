-- Four metrics of all delivered rows, within a state and across states.
-- uses: delivered_rows
SELECT *, same_value - cross_value AS difference
FROM (
    SELECT 'orders', (count(*) FILTER (same_state = 1))::DOUBLE, (count(*) FILTER (same_state = 0))::DOUBLE
    FROM delivered_rows
    UNION ALL
    SELECT 'avg_delivery_days', avg(delivery_time_days) FILTER (same_state = 1),
           avg(delivery_time_days) FILTER (same_state = 0)
    FROM delivered_rows
    UNION ALL
    SELECT 'avg_review', avg(review_score) FILTER (same_state = 1), avg(review_score) FILTER (same_state = 0)
    FROM delivered_rows
    UNION ALL
    SELECT 'negative_pct', avg(100 * is_negative_review) FILTER (same_state = 1),
           avg(100 * is_negative_review) FILTER (same_state = 0)
    FROM delivered_rows
) sides(metric, same_value, cross_value)
