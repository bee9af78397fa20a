WITH serving AS (
  FROM {{numbered_versions}} WHERE current_stage = 'Production'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC, version DESC) = 1
)
SELECT model_name, version, run_id,
  if(tagged_r2 + tagged_rmse IS NULL AND isfinite(metrics['test_r2']), metrics['test_r2'], tagged_r2) AS test_r2,
  if(tagged_r2 + tagged_rmse IS NULL AND isfinite(metrics['test_rmse']), metrics['test_rmse'], tagged_rmse)
    AS test_rmse
FROM serving LEFT JOIN tracking_runs USING (run_id)
