-- Review figures per band of delay.
-- uses: reviewed_rows
SELECT ['10+ days early', '5-10 days early', '0-5 days early',
        '0-5 days late', '5-10 days late', '10+ days late'][bucket_order] AS delivery_bucket,
       bucket_order,
       count(*) AS orders,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review,
       round(avg(100 * is_negative_review)::DECIMAL(30, 11), 1)::DOUBLE AS pct_negative
FROM (SELECT *, least(6, greatest(1, ceil(delivery_delta_days / 5) + 3))::INT AS bucket_order
      FROM reviewed_rows WHERE delivery_delta_days IS NOT NULL)
GROUP BY bucket_order
