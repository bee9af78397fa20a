WITH checked AS (
  SELECT DISTINCT *, list_where(
    ['atemp', 'holiday', 'hr', 'hum', 'mnth', 'prediction', 'season', 'temp', 'weathersit', 'weekday', 'windspeed',
      'workingday'],
    [ok IS NOT TRUE FOR ok IN [
      isfinite(atemp) AND atemp BETWEEN 0 AND 1, holiday IN (0, 1), hr BETWEEN 0 AND 23,
      isfinite(hum) AND hum BETWEEN 0 AND 1, mnth BETWEEN 1 AND 12, isfinite(prediction), season BETWEEN 1 AND 4,
      isfinite(temp) AND temp BETWEEN 0 AND 1, weathersit BETWEEN 1 AND 4, weekday BETWEEN 0 AND 6,
      isfinite(windspeed) AND windspeed BETWEEN 0 AND 1, workingday IN (0, 1)]]) AS bad_columns
  FROM prediction_log
)
SELECT request_id, record_no,
  CASE WHEN len(bad_columns) > 0 THEN 'quarantine' WHEN arrived_at > logged_at + INTERVAL 10 MINUTE THEN 'late'
    ELSE 'accepted' END AS destination,
  bad_columns
FROM checked
