SELECT date_trunc('minute', logged_at) AS window_start, endpoint, coalesce(model_version, 'unknown') AS model_version,
  CASE WHEN prediction < 100 THEN 'very_low' WHEN prediction < 200 THEN 'low' WHEN prediction < 400 THEN 'medium'
    WHEN prediction < 800 THEN 'high' ELSE 'very_high' END AS output_class,
  count(*) AS n, count(*) / 60 AS per_second
FROM {{served_records}} WHERE prediction IS NOT NULL GROUP BY 1, 2, 3, 4
