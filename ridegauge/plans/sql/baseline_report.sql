WITH known AS (
  SELECT *, avg(cnt) FILTER (split = 'train') OVER () AS fallback,
    avg(cnt) OVER (PARTITION BY station_id ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING)
      AS week_ago,
    avg(cnt) FILTER (split = 'train') OVER (PARTITION BY hr, weekday, season) AS usual
  FROM {{clean_rentals}} WHERE split IN ('train', 'test')
), forecasts(forecaster, y, p) AS (
  SELECT 'persistence', cnt, coalesce(week_ago, fallback) FROM known WHERE split = 'test'
  UNION ALL SELECT 'hourly_mean', cnt, coalesce(usual, fallback) FROM known WHERE split = 'test'
  UNION ALL SELECT 'model', target, prediction FROM {{comparable_hours}} WHERE yr = 0
  UNION ALL SELECT unnest(['persistence', 'hourly_mean', 'model']), NULL, NULL
), errors AS (
  SELECT forecaster, count(p) AS n, avg(abs(p - y)) AS mae, sqrt(avg(pow(p - y, 2))) AS rmse,
    if(var_pop(y) = 0, 0, 1 - avg(pow(p - y, 2)) / var_pop(y)) AS r2,
    avg(if(p = y, 0, 200 * abs(p - y) / (abs(p) + abs(y)))) AS smape
  FROM forecasts GROUP BY forecaster
)
SELECT *, 100 * (1 - rmse / (SELECT nullif(rmse, 0) FROM errors WHERE forecaster = 'persistence')) AS lift_pct
FROM errors
