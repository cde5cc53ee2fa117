SELECT r.run_id, r.experiment_id, e.name AS experiment_name, r.status FROM model_runs r JOIN experiments e ON r.experiment_id = e.experiment_id
