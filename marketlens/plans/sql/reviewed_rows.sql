-- The master rows of delivered orders that have a review score.
-- uses: delivered_rows
SELECT *, if(order_purchase_timestamp < TIMESTAMP '2024-07-01', 'train', 'test') AS split
FROM delivered_rows
WHERE review_score IS NOT NULL
