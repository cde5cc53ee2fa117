-- include: _runs
, history AS (
    SELECT row_number() OVER (ORDER BY start_time DESC, run_id) AS position, run_id, left(run_id, 8) AS short_id, experiment_id,
           coalesce(run_name, 'Unnamed') AS run_name, model_type, status, make_timestamp(start_time * 1000) AS started_at,
           (end_time - start_time) / 1000.0 AS duration_s, metrics['auc'] AS auc, metrics['accuracy'] AS accuracy
    FROM runs
)
SELECT * FROM history
