WITH grid AS (
  SELECT city_id, unnest(['season', 'yr', 'mnth', 'hr', 'holiday', 'weekday', 'workingday', 'weathersit',
    'temp', 'atemp', 'hum', 'windspeed', 'prediction', 'target']) AS column_name
  FROM (SELECT city_id FROM scored_hours WHERE yr = 0 UNION SELECT city_id FROM prediction_log)
)
SELECT city_id, column_name, coalesce(a, 0) AS n_reference, coalesce(b, 0) AS n_current, a + b IS NOT NULL AS usable,
  bool_or(usable AND column_name NOT IN ('prediction', 'target')) OVER (PARTITION BY city_id) AS city_testable
FROM grid
LEFT JOIN (SELECT city_id, column_name, count(*) AS a FROM {{reference_values}} WHERE isfinite(value) GROUP BY ALL)
  USING (city_id, column_name)
LEFT JOIN (SELECT city_id, column_name, count(*) AS b FROM {{logged_values}} WHERE isfinite(value) GROUP BY ALL)
  USING (city_id, column_name)
