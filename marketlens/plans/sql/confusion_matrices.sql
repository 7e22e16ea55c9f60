-- All four cells of each model's confusion matrix.
-- uses: logged_outcomes
SELECT model_name, actual, predicted, count(probability) AS pairs
FROM (SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM logged_outcomes)
LEFT JOIN logged_outcomes USING (model_name, actual, predicted)
GROUP BY ALL
