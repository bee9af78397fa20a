WITH members AS (
  SELECT *, unnest(['overall', 'season', 'weathersit', 'workingday']) AS field,
    unnest([0, season, weathersit, workingday]) AS code
  FROM {{comparable_hours}}
)
SELECT field, if(field = 'overall', 'all', code::VARCHAR) AS value, label, count(*) AS n,
  sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
  CASE WHEN n < 2 THEN NULL WHEN min(target) = max(target) THEN (mae = 0)::DOUBLE
    ELSE 1 - avg(miss * miss) / var_pop(target) END AS r2
FROM members LEFT JOIN code_labels USING (field, code)
WHERE code IS NOT NULL GROUP BY field, code, label HAVING field = 'overall' OR n >= 30
