SELECT best.*, p.version AS production_version, p.test_r2 AS production_r2, p.test_rmse AS production_rmse,
  CASE WHEN best.test_r2 < 0.70 THEN 'below_min_test_r2'
    WHEN p.version IS NULL THEN 'no_current_production'
    WHEN p.test_r2 IS NULL OR p.test_rmse IS NULL THEN 'current_production_metrics_unknown'
    WHEN best.test_r2 > p.test_r2 THEN 'candidate_improves_r2'
    WHEN best.test_r2 < p.test_r2 THEN 'candidate_degrades_r2'
    WHEN best.test_rmse <= p.test_rmse THEN 'candidate_ties_r2_and_improves_rmse'
    ELSE 'candidate_ties_r2_but_degrades_rmse' END AS compare_status,
  compare_status = 'no_current_production' OR contains(compare_status, 'improves') AS should_promote
FROM {{best_runs}} AS best LEFT JOIN {{production_versions}} AS p USING (model_name)
