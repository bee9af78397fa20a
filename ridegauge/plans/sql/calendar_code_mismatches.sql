WITH dated AS (
  SELECT *, dteday::DATE AS d, year(d)::INT - 2023 AS true_yr, month(d)::INT AS true_mnth,
    dayofweek(d)::INT AS true_weekday, (isodow(d) <= 5 AND holiday = 0)::INT AS true_workingday
  FROM {{clean_rentals}}
)
SELECT instant, make_timestamp(hour_no * 3600000000) AS observed_at,
  true_yr AS yr, true_mnth AS mnth, true_weekday AS weekday, true_workingday AS workingday,
  list_where(['mnth', 'weekday', 'workingday', 'yr'],
    [mnth != true_mnth, weekday != true_weekday, workingday != true_workingday, yr != true_yr]) AS wrong_columns
FROM dated WHERE len(wrong_columns) > 0
