WITH samples AS (SELECT *, 0 AS grp, yr = 1 AS is_current FROM {{clean_values}} WHERE column_name != 'cnt')
SELECT column_name, chi_square AS statistic, dof, if(chi_square_p < 1e-8, 0, chi_square_p) AS p_value,
  significant AS drifted
FROM {{two_samples}} WHERE NOT continuous
