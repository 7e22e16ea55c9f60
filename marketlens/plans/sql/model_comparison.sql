-- The comparison of the logged models in long form.
-- uses: model_evaluation_report
SELECT model_name,
       unnest(['roc_auc', 'pr_auc', 'f1', 'precision', 'recall', 'capture_rate_top20']) AS metric,
       unnest([roc_auc, pr_auc, f1, "precision", recall, capture_rate_top20]) AS value
FROM model_evaluation_report
