SELECT count(*) AS run_count, avg((end_time - start_time) / 1000.0) FILTER (WHERE end_time IS NOT NULL) AS avg_duration_s, max(metrics['auc']) AS best_auc, count(DISTINCT experiment_id) AS experiment_count FROM model_runs
