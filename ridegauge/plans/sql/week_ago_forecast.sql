SELECT instant, station_id, make_timestamp(hour_no * 3600000000) AS observed_at, cnt,
  coalesce(avg(cnt) OVER week_ago, avg(cnt) FILTER (yr = 0) OVER ()) AS prediction,
  count(*) OVER week_ago = 0 AS used_fallback
FROM {{clean_rentals}}
WINDOW week_ago AS (PARTITION BY station_id ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING)
