WITH readings AS (
  SELECT instance, scraped_at, regexp_extract(labels, '[{,]endpoint="([^"]*)"', 1) AS endpoint,
    regexp_extract(labels, '[{,]model_version="([^"]*)"', 1) AS model_version,
    regexp_extract(labels, '[{,]output_class="([^"]*)"', 1) AS output_class, arg_max(value, line_no) AS value
  FROM {{finite_samples}} WHERE metric = 'rental_inference_total' GROUP BY ALL
), steps AS (
  SELECT *,
    value - lag(value) OVER (PARTITION BY instance, endpoint, model_version, output_class ORDER BY scraped_at) AS step
  FROM readings
)
SELECT date_trunc('minute', scraped_at) AS minute_start, endpoint, output_class,
  sum(if(step < 0, value, step)) AS increase, increase / 60 AS per_second, count(*) FILTER (step < 0) AS n_restarts
FROM steps WHERE step IS NOT NULL GROUP BY 1, 2, 3
