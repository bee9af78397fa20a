SELECT window_start, metric, le, count(*) FILTER (x <= le::DOUBLE) AS n, n / 300 AS per_second
FROM {{moving_windows}} UNPIVOT (x FOR metric IN (confidence, temp, hr))
JOIN {{histogram_edges}} USING (metric) GROUP BY 1, 2, 3
