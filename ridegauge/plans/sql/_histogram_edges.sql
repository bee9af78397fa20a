SELECT metric, unnest(string_split(edges || ' +Inf', ' ')) AS le FROM (VALUES
  ('confidence', '0.0 0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8 0.9 1.0'),
  ('temp', '0.0 0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8 0.9 1.0'),
  ('hr', '0 3 6 9 12 15 18 21 24'),
  ('prediction', '0 25 50 100 200 400 800 1600'),
  ('latency_ms', '1 5 10 25 50 100 250 500 1000')
) AS histograms(metric, edges)
