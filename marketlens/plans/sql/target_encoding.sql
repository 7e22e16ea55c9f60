-- Category and states as their smoothed negative-review rate among training rows.
-- uses: filled_rows
SELECT order_id, is_negative_review, split, product_category, customer_state, seller_state,
       (coalesce(sum(known) OVER category, 0) + 10 * prior) / (count(known) OVER category + 10)
           AS product_category_encoded,
       (coalesce(sum(known) OVER buyer, 0) + 10 * prior) / (count(known) OVER buyer + 10) AS customer_state_encoded,
       (coalesce(sum(known) OVER seller, 0) + 10 * prior) / (count(known) OVER seller + 10) AS seller_state_encoded
FROM (SELECT *, if(split = 'train', is_negative_review, NULL) AS known, avg(known) OVER () AS prior FROM filled_rows)
WINDOW category AS (PARTITION BY product_category),
       buyer AS (PARTITION BY customer_state),
       seller AS (PARTITION BY seller_state)
