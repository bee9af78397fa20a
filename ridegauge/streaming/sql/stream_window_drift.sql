WITH windows AS (
  SELECT epoch_us(logged_at) // 3600000000 AS grp FROM {{served_records}} GROUP BY grp HAVING count(*) >= 30
), samples AS (
  SELECT epoch_us(logged_at) // 3600000000 AS grp, column_name, true AS is_current, value FROM {{logged_values}}
  UNION ALL SELECT unnest((SELECT list(grp) FROM windows)), column_name, false, value FROM {{reference_values}}
)
SELECT make_timestamp(grp * 3600000000) AS window_start, column_name, if(continuous, 'ks', 'chi_square') AS test,
  n_current, if(continuous, ks, chi_square) AS statistic, significant AS drifted
FROM {{two_samples}}
