SELECT city_id, count(*) OVER city AS total_predictions,
  count(*) FILTER (endpoint = '/predict/batch') OVER city AS batch_predictions,
  logged_at AS latest_at, prediction AS latest_prediction, confidence AS latest_confidence,
  avg(latency_ms) OVER city AS avg_latency_ms
FROM {{served_records}} WHERE prediction IS NOT NULL
WINDOW city AS (PARTITION BY city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY logged_at DESC, request_id DESC, record_no DESC) = 1
