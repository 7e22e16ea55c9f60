-- Delivered rows per review score.
-- uses: reviewed_rows
SELECT review_score, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM reviewed_rows
GROUP BY 1
