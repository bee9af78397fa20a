WITH samples AS (SELECT *, month_no AS grp, yr = 1 AS is_current FROM {{clean_values}} WHERE column_name != 'cnt'),
monitored AS (
  SELECT grp AS mnth, n_reference, n_current,
    coalesce(list(column_name ORDER BY column_name) FILTER (distance >= 0.1), []) AS drifted_features,
    len(drifted_features) / 11 AS drift_share, drift_share > 0.20 AS alert
  FROM {{two_samples}} WHERE n_reference >= 30 AND n_current >= 30 GROUP BY grp, n_reference, n_current
)
SELECT *, alert AND mnth - 1 IN (SELECT mnth FROM monitored WHERE alert) AS retrain FROM monitored
