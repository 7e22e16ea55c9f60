-- Figures of every English category.
-- uses: reviewed_rows
SELECT product_category,
       (row_number() OVER (ORDER BY round(sum(total_price), 2) DESC NULLS LAST, product_category))::INT
           AS revenue_rank,
       count(*) AS orders, sum(total_price) AS revenue, avg(review_score) AS avg_review, avg(total_price) AS avg_price
FROM reviewed_rows
WHERE product_category IS NOT NULL
GROUP BY 1
