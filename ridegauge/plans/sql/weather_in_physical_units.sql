SELECT instant, 47 * temp - 8 AS temp_c, 66 * atemp - 16 AS atemp_c, 100 * hum AS hum_pct, 67 * windspeed AS wind_kmh,
  (SELECT label FROM code_labels WHERE field = 'season' AND code = season) AS season_label,
  (SELECT label FROM code_labels WHERE field = 'mnth' AND code = mnth) AS month_label,
  (SELECT label FROM code_labels WHERE field = 'weekday' AND code = weekday) AS weekday_label,
  (SELECT label FROM code_labels WHERE field = 'weathersit' AND code = weathersit) AS weather_label,
  cnt
FROM {{clean_rentals}}
