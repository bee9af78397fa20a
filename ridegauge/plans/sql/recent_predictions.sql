WITH recent AS (
  SELECT *,
    row_number() OVER (PARTITION BY city_id ORDER BY logged_at DESC, request_id DESC, record_no DESC)::INT AS recency
  FROM {{served_records}} WHERE prediction IS NOT NULL QUALIFY recency <= 20
), latencies AS (
  SELECT city_id, list_sort(list(coalesce(latency_ms, 0)))[95 * (count(*) - 1) // 100 + 1] AS p95_latency_ms
  FROM recent GROUP BY city_id
)
SELECT city_id, recency, request_id, record_no, logged_at, season, mnth, hr, weathersit, prediction,
  CASE WHEN confidence >= 0.8 THEN 'High' WHEN confidence >= 0.6 THEN 'Medium' ELSE 'Low' END AS confidence_band,
  p95_latency_ms
FROM recent JOIN latencies USING (city_id)
