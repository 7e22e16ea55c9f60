-- KPIs for every choice of state, category and month; null means all.
-- uses: delivered_rows
SELECT customer_state, product_category, month, count(*) AS orders, sum(total_price) AS revenue,
       avg(total_price) AS avg_order_value, avg(review_score) AS avg_review,
       avg(100 * is_negative_review) AS negative_pct
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM delivered_rows)
GROUP BY CUBE (customer_state, product_category, month)
HAVING (grouping(customer_state) = 1 OR count(customer_state) > 0)
   AND (grouping(product_category) = 1 OR count(product_category) > 0)
   AND (grouping(month) = 1 OR count(month) > 0)
   AND count(*) > 0
