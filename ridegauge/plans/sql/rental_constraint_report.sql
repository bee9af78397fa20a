WITH raw AS (FROM hourly_rentals), cells AS {{rental_cells}}, checks(column_name, check_name, n_violations) AS (
  SELECT column_name, 'not_null', count(*) FILTER (value IS NULL OR isnan(value)) FROM cells GROUP BY 1
  UNION ALL SELECT column_name, 'in_range', count(*) FILTER (NOT isnan(value) AND value NOT BETWEEN low AND high)
    FROM cells GROUP BY 1
  UNION ALL SELECT 'instant', 'not_null', count(*) - count(instant) FROM raw
  UNION ALL SELECT 'dteday', 'not_null', count(*) - count(dteday) FROM raw
  UNION ALL SELECT 'dteday', 'is_date', count(dteday) FROM raw
    WHERE length(dteday) != 10 OR try_cast(dteday AS DATE)::VARCHAR IS DISTINCT FROM dteday
  UNION ALL SELECT 'instant', 'unique', count(*) FROM (FROM raw QUALIFY count(*) OVER (PARTITION BY instant) > 1)
)
SELECT column_name, check_name, (SELECT count(*) FROM raw) AS n_rows, n_violations, n_violations = 0 AS passed
FROM checks
