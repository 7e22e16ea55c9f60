-- KPIs per purchase month.
-- uses: delivered_rows
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS orders,
       round(sum(total_price), 2) AS revenue,
       round(avg(total_price)::DECIMAL(30, 11), 2)::DOUBLE AS aov,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review
FROM delivered_rows
GROUP BY 1
