WITH fitted AS (
  WITH records AS (SELECT *, instant AS record FROM {{clean_rentals}} WHERE yr = 0)
  SELECT column_name, if(code_no > 0, first(value ORDER BY copies DESC, value), median(value)) AS fill,
    avg(value) AS mean, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale,
    list(DISTINCT value) FILTER (code_no > 0) AS seen
  FROM (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies FROM {{encoded}})
  GROUP BY column_name, code_no
), filled AS (
  WITH records AS (SELECT DISTINCT *, {request_id: request_id, record_no: record_no} AS record FROM prediction_log)
  SELECT *, if(isfinite(value), value, fill) AS x FROM {{encoded}} JOIN fitted USING (column_name)
), scaled AS (
  PIVOT filled ON column_name IN (temp, atemp, hum, windspeed, hr_sin, hr_cos, mnth_sin, mnth_cos)
  USING max((x - mean) / scale) GROUP BY record
), flagged AS (
  SELECT record, list('cat__' || column_name || '_' || x::INT ORDER BY code_no) AS names
  FROM filled WHERE list_contains(seen, x) GROUP BY record
)
SELECT record.request_id, record.record_no, scaled.* EXCLUDE (record), coalesce(names, []) AS indicators
FROM scaled LEFT JOIN flagged USING (record)
