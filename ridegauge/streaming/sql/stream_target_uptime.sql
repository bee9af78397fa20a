WITH scrapes AS (
  SELECT *, date_trunc('minute', make_timestamp(epoch_us(scraped_at))) AS window_start,
    scraped_at = max(scraped_at) OVER (PARTITION BY instance, window_start) AS is_last
  FROM (SELECT DISTINCT * FROM metric_scrapes)
)
SELECT window_start, count(DISTINCT instance) AS n_targets, count(body) FILTER (is_last) AS n_up,
  count(*) AS n_scrapes, count(body) / count(*) AS availability
FROM scrapes GROUP BY window_start
