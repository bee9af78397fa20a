SELECT best.*,
  CASE WHEN first_version IS NOT NULL THEN 'reused'
    WHEN run_id IN (SELECT run_id FROM run_artifacts WHERE starts_with(path, 'model/')) THEN 'created'
    ELSE 'artifact_missing' END AS action,
  first_version, (coalesce(top, 0) + 1)::VARCHAR AS next_version
FROM {{best_runs}} AS best LEFT JOIN {{holders}} USING (model_name, run_id)
LEFT JOIN (SELECT model_name, max(version_no) AS top FROM {{numbered_versions}} GROUP BY ALL) USING (model_name)
WHERE test_r2 >= 0.70
