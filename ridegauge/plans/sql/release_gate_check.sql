WITH documents AS (
  SELECT *, if(path = 'metrics.json' AND json_valid(content), content, NULL)::JSON -> '$.test.rmse' AS rmse
  FROM run_artifacts
), runs AS (
  SELECT run_id, list(path) AS paths,
    max(try_cast(rmse AS DOUBLE)) FILTER (json_type(rmse) IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS test_rmse
  FROM documents GROUP BY run_id
), checked AS (
  SELECT *, [p FOR p IN ['metrics.json', 'model/model.bin', 'preprocessor/preprocessor.bin']
    IF NOT list_contains(paths, p)] AS missing
  FROM runs
)
SELECT run_id, len(paths)::INT AS n_files, 3 - len(missing)::INT AS n_available, missing, test_rmse,
  CASE WHEN len(missing) > 0 THEN 'missing_artifacts' WHEN test_rmse IS NULL THEN 'unreadable_metrics'
    WHEN test_rmse >= 80 THEN 'rmse_too_high' ELSE 'ok' END AS verdict
FROM checked
