-- Each logged probability with each scored review of its order.
SELECT model_name, probability, (review_score <= 2)::INT AS actual, (probability >= 0.5)::INT AS predicted
FROM score_log
JOIN order_reviews USING (order_id)
WHERE probability IS NOT NULL AND review_score IS NOT NULL
