-- The comparison of the logged models; the area under the ROC curve comes from rank sums.
-- uses: logged_outcomes, classification_report, capture_curve
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
                  + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank,
           avg(actual) OVER (PARTITION BY model_name ORDER BY probability DESC) AS precision_here
    FROM logged_outcomes
),
areas AS (
    SELECT model_name, count(*) AS pairs, sum(actual)::BIGINT AS positives,
           (sum(mid_rank * actual) - positives * (positives + 1) / 2)
               / nullif(positives * (pairs - positives), 0) AS roc_auc,
           coalesce(avg(precision_here) FILTER (actual = 1), 0) AS pr_auc
    FROM placed
    GROUP BY 1
)
SELECT areas.*, f1, "precision", recall,
       coalesce(captured / nullif(positives, 0), 0) AS capture_rate_top20,
       (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name))::INT AS model_rank
FROM areas
JOIN classification_report USING (model_name)
JOIN capture_curve USING (model_name)
WHERE line = 'Negative' AND flag_pct = 20
