-- include: _runs
, v AS (
    SELECT model_type, run_id, CAST(row_number() OVER (PARTITION BY model_type ORDER BY start_time, run_id) AS INTEGER) AS version, auc
    FROM runs WHERE status = 'FINISHED' AND auc IS NOT NULL
), b AS (
    SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY auc DESC, version DESC) AS r FROM v
)
SELECT model_type, run_id, version, auc, CASE WHEN r = 1 THEN 'Production' ELSE 'Staging' END AS stage FROM b
