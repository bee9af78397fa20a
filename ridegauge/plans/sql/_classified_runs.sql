SELECT *, lower(run_name) AS name,
  CASE WHEN tags['stage'] != '' THEN tags['stage']
    WHEN len([k FOR k IN map_keys(metrics) IF contains(k, 'drift')]) > 0 THEN 'drift'
    WHEN contains(name, 'persistence') OR contains(name, 'hourly_mean') THEN 'baseline'
    WHEN len([k FOR k IN map_keys(metrics) IF contains(k, 'cv_')]) > 0 THEN 'tune'
    WHEN list_has_any(map_keys(metrics), ['test_rmse', 'val_rmse']) THEN 'train'
    WHEN contains(name, 'debug') THEN 'debug' ELSE 'train' END AS stage,
  CASE WHEN tags['algo'] != '' THEN tags['algo'] WHEN tags['model_type'] != '' THEN tags['model_type']
    WHEN tags['estimator'] != '' THEN tags['estimator']
    WHEN list_has_all(map_keys(params), ['n_estimators', 'max_depth'])
      THEN if(map_contains(params, 'criterion'), 'rf', 'xgb')
    WHEN map_contains(params, 'num_leaves') THEN 'lgbm' WHEN map_contains(params, 'learning_rate_init') THEN 'mlp'
    WHEN list_has_all(map_keys(params), ['alpha', 'fit_intercept']) THEN 'lr'
    WHEN contains(name, 'persistence') THEN 'persistence'
    WHEN contains(name, 'hourly') AND contains(name, 'mean') THEN 'hourly_mean'
    WHEN contains(name, 'drift') THEN 'check' ELSE 'unknown' END AS algo
FROM tracking_runs
