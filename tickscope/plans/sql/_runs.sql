-- Runs with model type and AUC resolved.
WITH runs AS (
    SELECT *, coalesce(params['model_type'], 'Unknown') AS model_type, metrics['auc'] AS auc
    FROM model_runs
)
