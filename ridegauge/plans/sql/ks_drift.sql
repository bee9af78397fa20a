WITH samples AS (SELECT *, 0 AS grp, yr = 1 AS is_current FROM {{clean_values}}), tails AS (
  SELECT *, ks * sqrt(n_reference * n_current / (n_reference + n_current)) AS l,
    if(l < 0.2, 1, least(1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * l * l) FOR k IN range(1, 200)]))) AS p
  FROM {{two_samples}} WHERE kind = 'numeric'
)
SELECT column_name, n_reference, n_current, ks AS statistic, if(p < 1e-12, 0, p) AS p_value, p < 0.05 AS drifted
FROM tails
