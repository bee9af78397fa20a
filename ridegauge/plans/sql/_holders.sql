SELECT v.model_name, r.run_id, count(*) AS n_versions, min(v.version) AS first_version
FROM tracking_runs AS r JOIN experiments USING (experiment_id) JOIN model_versions AS v USING (model_name)
WHERE r.run_id IN (v.run_id, v.tags['run_id'], v.tags['source_run_id']) OR v.source = 'runs:/' || r.run_id || '/model'
GROUP BY ALL
