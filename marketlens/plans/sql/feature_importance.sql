-- The fifteen inputs that the tree model splits on most often.
SELECT (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank, *
FROM (
    SELECT feature, len(list_filter(nodes, lambda node: node.feature = feature)) AS importance
    FROM (SELECT unnest(feature_names) AS feature, nodes FROM saved_models WHERE model_name = 'best_model')
)
QUALIFY importance_rank <= 15
