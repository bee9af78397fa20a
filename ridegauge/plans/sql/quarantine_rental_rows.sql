WITH raw AS (FROM hourly_rentals), good AS {{valid_rentals}}, faults AS (
  SELECT instant, column_name FROM {{rental_cells}} WHERE value IS NULL OR value NOT BETWEEN low AND high
  UNION SELECT instant, 'dteday' FROM raw
    WHERE (length(dteday) = 10 AND try_cast(dteday AS DATE)::VARCHAR = dteday) IS NOT TRUE
), tallies AS (
  SELECT instant, n_rows, coalesce(n_valid, 0) AS n_valid, coalesce(n_versions, 0) AS n_versions, names
  FROM (SELECT instant, count(*) AS n_rows FROM raw GROUP BY 1)
  LEFT JOIN (SELECT instant, count(*) AS n_valid, count(DISTINCT good) AS n_versions FROM good GROUP BY 1)
    USING (instant)
  LEFT JOIN (SELECT instant, list(column_name ORDER BY column_name) AS names FROM faults GROUP BY 1) USING (instant)
)
SELECT instant, n_rows, n_rows - n_valid AS n_invalid, n_valid - n_versions AS n_repeats,
  if(n_versions = 1, 0, n_versions) AS n_conflicting, (n_versions = 1)::BIGINT AS n_kept,
  coalesce(names, []) AS bad_columns
FROM tallies WHERE n_rows > 1 OR n_valid = 0
