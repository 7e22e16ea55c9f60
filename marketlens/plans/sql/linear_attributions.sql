-- Each input's contribution to the linear model's log-odds, relative to the mean row.
-- uses: model_inputs
SELECT order_id, feature, feature_value,
       coefficient * (feature_value - mean) AS attribution,
       intercept + sum(coefficient * mean) OVER (PARTITION BY order_id) AS base_value,
       intercept + sum(coefficient * feature_value) OVER (PARTITION BY order_id) AS log_odds
FROM (
    SELECT *, sum(feature_value * reviews) OVER input / sum(reviews) OVER input AS mean
    FROM model_inputs
    WHERE model_name = 'linear_model'
    WINDOW input AS (PARTITION BY feature)
)
