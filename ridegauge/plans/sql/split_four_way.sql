WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY yr ORDER BY u) AS place, count(*) OVER (PARTITION BY yr) AS n
  FROM {{clean_rentals}}
)
SELECT instant, season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed, cnt,
  CASE WHEN yr = 1 THEN 'production' WHEN place <= ceil(n / 10) THEN 'reference'
    WHEN place <= ceil(n / 10) + ceil((n - ceil(n / 10)) / 5) THEN 'test' ELSE 'train' END AS split
FROM ranked
