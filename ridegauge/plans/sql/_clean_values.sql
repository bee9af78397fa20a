-- One row per clean row and feature or target.
SELECT * FROM (
  SELECT city_id, yr, u, mnth AS month_no,
    COLUMNS('^(season|mnth|hr|holiday|weekday|workingday|weathersit|a?temp|hum|windspeed|cnt)$')::DOUBLE
  FROM {{clean_rentals}}
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (city_id, yr, u, month_no))))
