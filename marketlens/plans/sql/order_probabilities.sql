-- Each saved model's probability for every reviewed order.
-- uses: model_inputs
WITH RECURSIVE tree_nodes AS (SELECT model_name, unnest(nodes, recursive := true) FROM saved_models),
walk AS (
    SELECT DISTINCT model_name, order_id, tree, node
    FROM (SELECT DISTINCT model_name, order_id FROM model_inputs) JOIN tree_nodes USING (model_name)
    WHERE node = 0
    UNION ALL
    SELECT model_name, order_id, tree, if(feature_value <= threshold, left_node, right_node)
    FROM walk
    JOIN tree_nodes USING (model_name, tree, node)
    JOIN model_inputs USING (model_name, order_id, feature)
),
terms AS (
    SELECT model_name, order_id, leaf_value AS term
    FROM walk JOIN tree_nodes USING (model_name, tree, node) WHERE feature IS NULL
    UNION ALL
    SELECT model_name, order_id, any_value(intercept) + coalesce(sum(coefficient * feature_value), 0)
    FROM model_inputs GROUP BY 1, 2
)
SELECT model_name, order_id, 1 / (1 + exp(-sum(term))) AS probability FROM terms GROUP BY 1, 2
