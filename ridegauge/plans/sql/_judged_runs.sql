SELECT *, metrics['test_r2'] AS test_r2, metrics['test_rmse'] AS test_rmse,
  coalesce(isfinite(test_r2) AND isfinite(test_rmse), false) AS evaluated,
  [entry.value FOR entry IN list_concat(list_sort(map_entries(params)), list_sort(map_entries(tags)))
    IF entry.value IS NOT NULL AND regexp_full_match(lower(entry.key), '(validation|gate)[-._]passed')][1] AS flag,
  evaluated AND (status IS NULL OR upper(status) = 'FINISHED') AND (flag IS NULL OR lower(flag) = 'true') AS eligible
FROM tracking_runs
