-- The numeric inputs and the codes of records(record, features), one row per value.
SELECT * FROM (
  SELECT record, temp, atemp, hum, windspeed,
    sin(2 * pi() * hr / 24) AS hr_sin, cos(2 * pi() * hr / 24) AS hr_cos,
    sin(2 * pi() * (mnth - 1) / 12) AS mnth_sin, cos(2 * pi() * (mnth - 1) / 12) AS mnth_cos,
    COLUMNS('^(season|holiday|workingday|weathersit|weekday)$')::DOUBLE
  FROM records
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record)))),
LATERAL (
  SELECT list_position(['season', 'holiday', 'workingday', 'weathersit', 'weekday'], column_name) AS code_no
)
