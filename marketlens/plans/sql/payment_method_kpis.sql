-- KPIs per primary payment type.
-- uses: reviewed_rows
SELECT payment_type,
       count(*) AS orders,
       round(avg(total_price)::DECIMAL(30, 11), 2)::DOUBLE AS avg_order_value,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review,
       round(avg(payment_installments)::DECIMAL(30, 11), 2)::DOUBLE AS avg_installments
FROM reviewed_rows
GROUP BY 1
