-- The statistics of samples(grp, column_name, is_current, value).
WITH counts AS (
  SELECT grp, column_name, value,
    (count(*) FILTER (NOT is_current))::DOUBLE AS a, (count(*) FILTER (is_current))::DOUBLE AS b
  FROM samples WHERE isfinite(value) GROUP BY ALL
), curves AS (
  SELECT *, sum(a) OVER whole AS n, sum(b) OVER whole AS m, a / n AS p, b / m AS q,
    abs(sum(a) OVER running / n - sum(b) OVER running / m) AS gap,
    lead(value, 1, value) OVER running - value AS width,
    n * (a + b) / (n + m) AS expected_a, m * (a + b) / (n + m) AS expected_b
  FROM counts
  WINDOW whole AS (PARTITION BY grp, column_name), running AS (PARTITION BY grp, column_name ORDER BY value)
), moments AS (
  SELECT grp, column_name, stddev_pop(value) FILTER (NOT is_current) AS std_reference,
    avg(value) FILTER (NOT is_current) AS mean_reference, avg(value) FILTER (is_current) AS mean_current
  FROM samples WHERE isfinite(value) GROUP BY ALL
), tested AS (
  SELECT grp, column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
    1.358 * sqrt((n + m) / (n * m)) AS critical_value, max(gap) AS ks, sum(gap * width) AS wasserstein,
    sum(pow(a - expected_a, 2) / expected_a + pow(b - expected_b, 2) / expected_b) AS chi_square,
    count(*)::INT - 1 AS dof,
    sqrt(greatest(0, sum(if(p > 0, p * ln(p / ((p + q) / 2)), 0) + if(q > 0, q * ln(q / ((p + q) / 2)), 0)) / 2))
      AS js_distance,
    sum((if(q > 0, q, 1e-4) - if(p > 0, p, 1e-4)) * ln(if(q > 0, q, 1e-4) / if(p > 0, p, 1e-4))) AS psi
  FROM curves WHERE n > 0 AND m > 0 GROUP BY grp, column_name, n, m
)
SELECT *,
  -- One less the series of the lower incomplete gamma function.
  CASE WHEN dof = 0 OR chi_square <= 0 THEN 1 WHEN chi_square > 1000 THEN 0 ELSE 1 - list_sum([
    exp((dof / 2 + j) * ln(chi_square / 2) - chi_square / 2 - lgamma(dof / 2 + j + 1)) FOR j IN range(1000)
  ]) END AS chi_square_p,
  if(column_name IN ('season', 'holiday', 'workingday', 'weathersit', 'weekday'), 'categorical', 'numeric')
    AS kind,
  if(kind = 'numeric', wasserstein / greatest(std_reference, 0.001), js_distance) AS distance,
  column_name IN ('temp', 'atemp', 'hum', 'windspeed', 'prediction') AS continuous,
  if(continuous, ks > critical_value, chi_square_p < 0.05) AS significant
FROM tested JOIN moments USING (grp, column_name)
