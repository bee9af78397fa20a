SELECT window_start, count(*) AS n, count(*) / 300 AS per_second, avg(prediction) AS avg_prediction,
  avg(latency_ms) AS avg_latency_ms, avg(confidence) AS avg_confidence
FROM {{moving_windows}} GROUP BY window_start
