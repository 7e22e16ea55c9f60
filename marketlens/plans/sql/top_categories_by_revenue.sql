-- The ten source categories with the highest revenue.
-- uses: delivered_rows
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category_name))::INT AS revenue_rank, *
FROM (
    SELECT product_category_name,
           count(*) AS orders,
           round(sum(total_price), 2) AS revenue,
           round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review
    FROM delivered_rows
    WHERE product_category_name IS NOT NULL
    GROUP BY 1
)
QUALIFY revenue_rank <= 10
