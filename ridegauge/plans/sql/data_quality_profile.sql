WITH raw AS (FROM hourly_rentals WHERE yr IN (0, 1)), cells AS (
  SELECT row_yr AS yr, column_name, if(isfinite(value), value, NULL) AS x,
    count(x) OVER (PARTITION BY yr, column_name, x) AS copies
  FROM {{rental_cells}} WHERE column_name NOT IN ('yr', 'casual', 'registered')
)
SELECT yr, column_name, count(x) AS n, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
  avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
  quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
  first(x ORDER BY copies DESC, x) AS top_value, nullif(max(copies), 0) AS top_count
FROM cells GROUP BY ALL
