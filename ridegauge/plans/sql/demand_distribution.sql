SELECT coalesce(city_id::VARCHAR, 'all') AS scope, count(*) AS n, min(cnt) AS min_cnt, max(cnt) AS max_cnt,
  avg(cnt) AS mean_cnt, stddev_samp(cnt) AS std_cnt,
  CASE WHEN n < 3 THEN NULL WHEN min_cnt = max_cnt THEN 0 ELSE skewness(cnt) END AS skew,
  quantile_cont(cnt, 0.5) AS p50, quantile_cont(cnt, 0.75) AS p75, quantile_cont(cnt, 0.9) AS p90,
  quantile_cont(cnt, 0.95) AS p95, quantile_cont(cnt, 0.99) AS p99
FROM {{clean_rentals}} GROUP BY ROLLUP (city_id)
