-- Per-class figures, their averages and the accuracy of each model.
-- uses: logged_outcomes
WITH classes AS (
    SELECT model_name, if(label = 1, 'Negative', 'Positive') AS line,
           coalesce(avg((actual = label)::INT) FILTER (predicted = label), 0) AS "precision",
           coalesce(avg((predicted = label)::INT) FILTER (actual = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual = label) AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM logged_outcomes)
    GROUP BY model_name, label
)
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((actual = predicted)::INT), count(*) FROM logged_outcomes GROUP BY 1
