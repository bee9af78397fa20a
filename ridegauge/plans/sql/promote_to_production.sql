WITH registered AS {{registrations}}, approved AS (
  SELECT model_name, coalesce(first_version, next_version) AS chosen, compare_status AS reason, production_version
  FROM registered JOIN {{decisions}} USING (model_name) WHERE should_promote AND action != 'artifact_missing'
), versions AS (
  SELECT model_name, version, run_id, current_stage AS stage, false AS created FROM model_versions
  UNION ALL SELECT model_name, next_version, run_id, 'None', true FROM registered WHERE action = 'created'
)
SELECT model_name, version, run_id,
  CASE WHEN version = chosen THEN 'Production' WHEN version != chosen AND stage = 'Production' THEN 'Archived'
    ELSE stage END AS current_stage,
  created, coalesce(version = chosen, false) AS promoted, if(promoted, reason, NULL) AS compare_status,
  if(promoted, coalesce(production_version, ''), NULL) AS previous_production_version
FROM versions LEFT JOIN approved USING (model_name)
