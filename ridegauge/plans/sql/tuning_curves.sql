WITH trials AS (
  SELECT *, try_cast(run_name[11:] AS INT) AS trial, metrics['cv_rmse'] AS cv_rmse FROM tracking_runs
  WHERE parent_run_id IS NOT NULL AND regexp_full_match(run_name, 'hpo_trial_\d{1,9}') AND isfinite(cv_rmse)
)
SELECT run_id, parent_run_id, trial, cv_rmse,
  min(cv_rmse) OVER (PARTITION BY parent_run_id ORDER BY trial, start_time, run_id) AS best_so_far,
  row_number() OVER (PARTITION BY parent_run_id ORDER BY cv_rmse, trial, start_time, run_id) = 1 AS is_best
FROM trials
