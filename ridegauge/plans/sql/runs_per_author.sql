SELECT coalesce(nullif(lower(regexp_replace(tags['author'], '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''), 'unknown') AS author,
  count(*) AS n_runs, count(DISTINCT experiment_id) AS n_experiments,
  row_number() OVER (ORDER BY n_runs DESC, author) AS author_rank
FROM tracking_runs GROUP BY author
