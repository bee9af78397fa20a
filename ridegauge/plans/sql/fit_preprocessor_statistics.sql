WITH raw AS (SELECT DISTINCT * FROM hourly_rentals WHERE yr = 0), records AS (
  PIVOT (SELECT row_no AS record, column_name, if(value BETWEEN low AND high, value, NULL) AS x FROM {{rental_cells}})
  ON column_name IN (season, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed)
  USING max(x)
), encoded AS {{encoded}}, fills AS (
  SELECT column_name, if(code_no > 0, first(value ORDER BY copies DESC, value), median(value)) AS fill_value
  FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM encoded)
  GROUP BY column_name, code_no
)
SELECT column_name, count(*) - count(value) AS n_missing, fill_value,
  avg(filled) AS mean_value, if(stddev_pop(filled) < 1e-9, 1, stddev_pop(filled)) AS scale,
  list_sort(list(DISTINCT value::INT) FILTER (code_no > 0 AND value IS NOT NULL)) AS categories
FROM (
  SELECT *, if(code_no IS NULL, coalesce(value, fill_value), NULL) AS filled
  FROM encoded JOIN fills USING (column_name)
) GROUP BY column_name, fill_value
