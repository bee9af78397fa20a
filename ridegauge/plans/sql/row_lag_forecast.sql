SELECT instant, station_id, cnt,
  coalesce(lag(cnt, 168) OVER timeline, avg(cnt) FILTER (yr = 0) OVER ()) AS prediction,
  (hour_no - lag(hour_no, 168) OVER timeline)::INT AS hours_back
FROM {{clean_rentals}}
WINDOW timeline AS (PARTITION BY station_id ORDER BY dteday, hr, instant)
