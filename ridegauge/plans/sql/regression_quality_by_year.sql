SELECT model_version, if(yr = 0, 'reference', 'current') AS side, count(*) AS n, avg(miss) AS mean_error,
  avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, 100 * avg(abs(miss / target)) FILTER (target != 0) AS mape,
  quantile_cont(miss, 0.05) AS error_p05, quantile_cont(miss, 0.5) AS error_p50,
  quantile_cont(miss, 0.95) AS error_p95
FROM {{comparable_hours}} WHERE yr IN (0, 1) GROUP BY ALL
