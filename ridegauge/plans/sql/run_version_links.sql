SELECT run_id, model_name, coalesce(n_versions, 0) AS n_versions, first_version,
  first_version IS NOT NULL AS registered
FROM {{judged_runs}} JOIN experiments USING (experiment_id) LEFT JOIN {{holders}} USING (model_name, run_id)
WHERE evaluated AND model_name IS NOT NULL
