WITH cells AS (
  FROM {{clean_values}} WHERE column_name IN ('temp', 'atemp', 'hum', 'windspeed', 'hr', 'mnth', 'cnt')
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
  nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (u) GROUP BY ALL
