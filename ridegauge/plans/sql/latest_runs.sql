SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id)::INT AS recency,
  run_id, status, make_timestamp(start_time * 1000) AS started_at,
  if(end_time != 0, end_time - start_time, NULL) AS duration_ms,
  if(isfinite(metrics['test_rmse']), metrics['test_rmse'], NULL) AS rmse,
  if(isfinite(metrics['test_mae']), metrics['test_mae'], NULL) AS mae,
  if(isfinite(metrics['test_r2']), metrics['test_r2'], NULL) AS r2
FROM tracking_runs QUALIFY recency <= 10
