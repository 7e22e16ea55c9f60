-- Scored reviews of known orders per score, and how many of them have a comment.
SELECT review_score, count(*) AS reviews, count(*) FILTER (review_comment_message <> '') AS commented,
       100 * commented / reviews AS commented_pct
FROM order_reviews
WHERE review_score IS NOT NULL AND order_id IN (SELECT order_id FROM market_orders)
GROUP BY 1
