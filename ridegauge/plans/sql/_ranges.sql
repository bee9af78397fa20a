SELECT * FROM (VALUES
  ('season', 1, 4), ('yr', 0, 1), ('mnth', 1, 12), ('hr', 0, 23), ('holiday', 0, 1), ('weekday', 0, 6),
  ('workingday', 0, 1), ('weathersit', 1, 4), ('temp', 0, 1), ('atemp', 0, 1), ('hum', 0, 1),
  ('windspeed', 0, 1), ('casual', 0, 1e300), ('registered', 0, 1e300), ('cnt', 1, 1e300)
) AS ranges(column_name, low, high)
