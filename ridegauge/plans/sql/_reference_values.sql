-- One row per distinct held-out hour and code, weather reading, prediction or target.
SELECT city_id, score_id, column_name, value FROM (SELECT DISTINCT * FROM scored_hours WHERE yr = 0)
UNPIVOT (value FOR column_name IN
  (season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed, prediction, target))
