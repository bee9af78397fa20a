WITH runs AS (SELECT *, eligible AND test_r2 >= 0.70 AS fit FROM {{judged_runs}}), best AS (
  FROM runs WHERE fit QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY test_r2 DESC, test_rmse, run_id) = 1
), funnels AS (
  SELECT experiment_id, count(run_id) AS n_runs, count(*) FILTER (evaluated) AS n_candidates,
    count(*) FILTER (fit) AS n_eligible
  FROM experiments LEFT JOIN runs USING (experiment_id) GROUP BY ALL
)
SELECT funnels.*, run_id, test_r2, test_rmse FROM funnels LEFT JOIN best USING (experiment_id)
