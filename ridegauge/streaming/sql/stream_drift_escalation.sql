WITH windows AS (
  SELECT city_id, epoch_us(logged_at) // 21600000000 AS period, [city_id, period] AS grp, count(*) AS n_records
  FROM {{served_records}} WHERE city_id IN (SELECT city_id FROM scored_hours WHERE yr = 0)
  GROUP BY city_id, period HAVING count(*) >= 30
), samples AS (
  SELECT [city_id, epoch_us(logged_at) // 21600000000] AS grp, column_name, true AS is_current, value
  FROM {{logged_values}} WHERE column_name NOT IN ('yr', 'prediction')
  UNION ALL SELECT grp, column_name, false, value FROM {{reference_values}} JOIN windows USING (city_id)
), verdicts AS (
  SELECT city_id, period, n_records, coalesce(avg(significant::INT), 0) AS drift_share, drift_share > 0.20 AS alert,
    period - row_number() OVER (PARTITION BY city_id, alert ORDER BY period) AS island
  FROM windows LEFT JOIN {{two_samples}} USING (grp) GROUP BY city_id, period, n_records
)
SELECT city_id, make_timestamp(period * 21600000000) AS window_start, n_records AS n_current, drift_share, alert,
  if(alert, row_number() OVER (PARTITION BY city_id, alert, island ORDER BY period), 0)::INT AS streak,
  streak >= 2 AS retrain
FROM verdicts
