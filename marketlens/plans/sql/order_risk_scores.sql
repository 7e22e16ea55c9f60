-- The tree model's risk of every reviewed order.
-- uses: order_probabilities
SELECT order_id, round(probability, 4) AS risk_probability, round(100 * probability, 1) AS risk_score,
       CASE WHEN probability >= 0.6 THEN 'HIGH' WHEN probability >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       if(probability >= 0.5, 'negative', 'positive') AS prediction
FROM order_probabilities
WHERE model_name = 'best_model'
