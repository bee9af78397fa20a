SELECT coalesce(model_version, 'unknown') AS model_version, metric, le, count(*) FILTER (x <= le::DOUBLE) AS n,
  sum(x) AS value_sum
FROM {{served_records}} UNPIVOT (x FOR metric IN (confidence, temp, hr, prediction, latency_ms))
JOIN {{histogram_edges}} USING (metric) GROUP BY 1, 2, 3
