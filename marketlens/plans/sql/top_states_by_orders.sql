-- The ten states with most delivered rows.
-- uses: delivered_rows
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_state NULLS LAST))::INT AS state_rank,
       customer_state,
       count(*) AS orders,
       round(sum(total_price), 2) AS revenue,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review
FROM delivered_rows
GROUP BY customer_state
QUALIFY state_rank <= 10
