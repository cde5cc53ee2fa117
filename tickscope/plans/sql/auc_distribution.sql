-- include: _runs
SELECT model_type, count(*) AS run_count, min(auc) AS auc_min, quantile_cont(auc, 0.25) AS auc_q1, quantile_cont(auc, 0.5) AS auc_median,
       quantile_cont(auc, 0.75) AS auc_q3, max(auc) AS auc_max FROM runs WHERE auc IS NOT NULL GROUP BY model_type
