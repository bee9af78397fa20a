WITH raw AS (FROM hourly_rentals), clean AS {{clean_rentals}},
samples AS (SELECT 0 AS grp, 'temp' AS column_name, yr = 1 AS is_current, temp AS value FROM clean)
SELECT (SELECT count(*) FROM raw) AS total_rows,
  (SELECT count(*) FROM {{rental_cells}} WHERE value IS NULL OR isnan(value))
    + (SELECT count(*) - count(dteday) FROM raw) AS missing_cells,
  skewness(cnt) AS cnt_skew, corr(temp, atemp) AS temp_atemp_corr,
  (SELECT list(hr ORDER BY mean DESC, hr)[:5] FROM (SELECT hr, avg(cnt) AS mean FROM clean GROUP BY hr))
    AS peak_hours,
  count(*) FILTER (yr = 0) AS rows_yr0, count(*) FILTER (yr = 1) AS rows_yr1,
  avg(temp) FILTER (yr = 0) AS mean_temp_yr0, avg(temp) FILTER (yr = 1) AS mean_temp_yr1,
  (SELECT ks FROM {{two_samples}}) AS temp_ks, bool_and(casual + registered = cnt) AS counts_add_up
FROM clean
