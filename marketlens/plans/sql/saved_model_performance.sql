-- Each saved model's figures on the reviewed rows, from probabilities to four decimals.
-- uses: order_probabilities, filled_features
WITH scored AS (
    SELECT model_name, is_negative_review AS actual, round(probability, 4) AS p,
           rank() OVER (PARTITION BY model_name ORDER BY round(probability, 4))
               + (count(*) OVER (PARTITION BY model_name, round(probability, 4)) - 1) / 2 AS mid_rank
    FROM order_probabilities
    JOIN filled_features USING (order_id)
)
SELECT model_name, count(actual) AS scored_rows, count(*) FILTER (actual = 1) AS positives,
       count(*) FILTER (p >= 0.5 AND actual = 1) AS tp, count(*) FILTER (p >= 0.5 AND actual = 0) AS fp,
       count(*) FILTER (p < 0.5 AND actual = 1) AS fn, count(*) FILTER (p < 0.5 AND actual = 0) AS tn,
       (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * (fp + tn), 0) AS roc_auc,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM saved_models
LEFT JOIN scored USING (model_name)
GROUP BY 1
