WITH samples AS (SELECT *, city_id AS grp, yr = 1 AS is_current FROM {{clean_values}} WHERE column_name != 'cnt')
SELECT grp AS city_id, column_name AS feature, kind, distance, distance >= 0.1 AS drifted,
  (count(*) FILTER (distance >= 0.1) OVER (PARTITION BY grp))::INT AS n_drifted,
  round(n_drifted / 11, 3) AS share_drifted, n_drifted >= 5.5 AS dataset_drift
FROM {{two_samples}}
