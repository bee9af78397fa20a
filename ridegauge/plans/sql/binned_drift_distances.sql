WITH readings AS (
  SELECT city_id, column_name, false AS is_current, value AS x FROM {{clean_values}} WHERE yr = 0
  UNION ALL SELECT city_id, column_name, true, value FROM {{logged_values}}
), samples AS (
  SELECT city_id AS grp, column_name, is_current,
    if(column_name IN ('temp', 'atemp', 'hum', 'windspeed'), [k FOR k IN range(1, 11) IF x <= k / 10][1], x) AS value
  FROM readings JOIN {{ranges}} USING (column_name) WHERE x BETWEEN low AND high
)
SELECT grp AS city_id, column_name AS feature, n_reference, n_current, psi, js_distance FROM {{two_samples}}
