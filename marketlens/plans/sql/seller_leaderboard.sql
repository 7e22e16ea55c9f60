-- The first and last ten active sellers for each sort choice.
-- uses: reviewed_rows
WITH active AS (
    SELECT seller_id,
           left(seller_id, 12) || '...' AS seller_label,
           count(*) AS orders,
           round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review,
           round(avg(100 * is_negative_review)::DECIMAL(30, 11), 1)::DOUBLE AS negative_pct,
           round(sum(total_price), 2) AS revenue,
           round(avg(delivery_time_days)::DECIMAL(30, 11), 2)::DOUBLE AS avg_delivery
    FROM reviewed_rows
    WHERE seller_id IS NOT NULL
    GROUP BY 1
    HAVING count(*) >= 10
),
placed AS (
    SELECT sort_by, row_number() OVER (PARTITION BY sort_by ORDER BY badness NULLS LAST, seller_id) AS seller_rank,
           * EXCLUDE (sort_by, badness)
    FROM (SELECT *, unnest(['avg_review', 'orders', 'revenue', 'negative_pct', 'avg_delivery']) AS sort_by,
                 unnest([-avg_review, -orders, -revenue, negative_pct, avg_delivery]) AS badness
          FROM active)
)
SELECT sort_by, 'top' AS board, * EXCLUDE (sort_by) FROM placed WHERE seller_rank <= 10
UNION ALL
SELECT sort_by, 'bottom', * EXCLUDE (sort_by) FROM placed WHERE seller_rank > (SELECT count(*) - 10 FROM active)
