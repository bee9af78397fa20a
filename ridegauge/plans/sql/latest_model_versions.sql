SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC, version DESC)::INT AS recency,
  version, current_stage, run_id, make_timestamp(creation_time * 1000) AS created_at,
  tagged_r2 AS test_r2, tagged_rmse AS test_rmse
FROM {{numbered_versions}} QUALIFY recency <= 10
