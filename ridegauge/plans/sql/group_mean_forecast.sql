WITH means AS (
  SELECT *, avg(cnt) FILTER (yr = 0) OVER (PARTITION BY station_id, hr, weekday, season) AS of_group,
    avg(cnt) FILTER (yr = 0) OVER (PARTITION BY station_id) AS of_station,
    avg(cnt) FILTER (yr = 0) OVER () AS of_all
  FROM {{clean_rentals}}
)
SELECT instant, station_id, cnt, coalesce(of_group, of_station, of_all) AS prediction,
  CASE WHEN of_group IS NOT NULL THEN 'group' WHEN of_station IS NOT NULL THEN 'station' ELSE 'overall' END AS basis
FROM means WHERE yr = 1
