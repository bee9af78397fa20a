WITH samples AS (
  SELECT *, 0 AS grp,
    row_number() OVER (PARTITION BY column_name ORDER BY u) > count(*) OVER (PARTITION BY column_name) // 2
      AS is_current
  FROM {{clean_values}} WHERE yr = 0 AND u < 0.1 AND column_name != 'cnt'
)
SELECT column_name AS feature, if(kind = 'numeric', 'ks', 'chi_square') AS test, n_reference AS n_first,
  n_current AS n_second, if(kind = 'numeric', ks, chi_square) AS statistic,
  if(kind = 'numeric', ks > critical_value, chi_square_p < 0.05) AS drifted
FROM {{two_samples}}
