-- One row per distinct logged record and code, weather reading or prediction.
SELECT city_id, logged_at, request_id, record_no, column_name, value FROM (SELECT DISTINCT * FROM prediction_log)
UNPIVOT (value FOR column_name IN
  (season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed, prediction))
