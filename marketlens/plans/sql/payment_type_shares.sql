-- Delivered rows per payment type.
-- uses: delivered_rows
SELECT payment_type, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM delivered_rows
WHERE payment_type IS NOT NULL
GROUP BY 1
