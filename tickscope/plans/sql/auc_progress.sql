-- include: _runs
SELECT model_type, row_number() OVER (PARTITION BY model_type ORDER BY start_time, run_id) AS seq, run_id, start_time, auc FROM runs WHERE auc IS NOT NULL
