-- The ten worst-rated categories with at least 50 rows.
-- uses: category_stats
SELECT (row_number() OVER (ORDER BY avg_review, product_category))::INT AS worst_rank,
       product_category, orders, avg_review,
       CASE WHEN avg_review >= 4 THEN 'green' WHEN avg_review >= 3.5 THEN 'orange' ELSE 'red' END AS band
FROM category_stats
WHERE orders >= 50
QUALIFY worst_rank <= 10
