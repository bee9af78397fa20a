SELECT city_id, model_version, yr, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
  CASE WHEN n < 2 THEN NULL WHEN min(target) = max(target) THEN (mae = 0)::DOUBLE
    ELSE 1 - avg(miss * miss) / var_pop(target) END AS r2,
  coalesce(r2 >= 0.70, false) AS r2_passed, rmse < 80 AS rmse_passed, r2_passed AND rmse_passed AS passed
FROM {{comparable_hours}} WHERE yr IS NOT NULL GROUP BY city_id, model_version, yr
