-- Mean review score per common instalment plan.
-- uses: reviewed_rows
SELECT payment_installments, count(*) AS orders, avg(review_score) AS avg_review
FROM reviewed_rows
WHERE payment_installments IS NOT NULL
GROUP BY 1
HAVING count(*) >= 50
