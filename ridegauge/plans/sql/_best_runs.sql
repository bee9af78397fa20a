SELECT model_name, run_id, test_r2, test_rmse FROM {{judged_runs}} JOIN experiments USING (experiment_id)
WHERE eligible AND model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY test_r2 DESC, test_rmse, run_id) = 1
