WITH names AS (
  SELECT DISTINCT instance, regexp_extract(line, '^[^ {]*') AS name FROM {{page_lines}}
  WHERE NOT starts_with(line, '#') AND contains(line, ' ')
), themes AS (
  SELECT DISTINCT instance, unnest(['latency', 'confidence', 'model', 'inference', 'drift', 'prediction']) AS theme
  FROM metric_scrapes
)
SELECT themes.instance, theme, count(name) > 0 AS found, count(name)::INT AS n_names,
  coalesce(array_to_string(list(name ORDER BY name)[:6], ', '), '') AS first_names
FROM themes LEFT JOIN names ON names.instance = themes.instance AND contains(lower(name), theme) GROUP BY 1, 2
