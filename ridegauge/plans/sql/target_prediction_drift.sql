WITH samples AS (
  SELECT model_version AS grp, yr = 1 AS is_current, unnest(['target', 'prediction']) AS column_name,
    unnest([target, prediction]) AS value
  FROM (SELECT DISTINCT * FROM scored_hours WHERE yr IN (0, 1))
)
SELECT grp AS model_version, column_name, n_reference, n_current, mean_reference, mean_current,
  ks AS ks_statistic, wasserstein, ks > critical_value AS drifted
FROM {{two_samples}}
