-- Each saved model's inputs for every reviewed order, one row per input.
-- uses: filled_features
WITH reviewed AS (
    SELECT * EXCLUDE (is_negative_review, product_category, customer_state, seller_state), count(*) AS reviews
    FROM filled_features
    GROUP BY ALL
),
numbers AS (
    UNPIVOT (SELECT * EXCLUDE (payment_type, reviews) FROM reviewed)
    ON COLUMNS(* EXCLUDE (order_id)) INTO NAME feature VALUE amount
)
SELECT model_name, intercept, order_id, reviews, feature, coefficient,
       coalesce(amount, (feature = 'payment_type_' || payment_type)::DOUBLE) AS feature_value
FROM (SELECT model_name, intercept, unnest(feature_names) AS feature, unnest(coefficients) AS coefficient
      FROM saved_models)
JOIN reviewed ON true
LEFT JOIN numbers USING (order_id, feature)
