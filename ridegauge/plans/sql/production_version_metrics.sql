SELECT * FROM (
  SELECT model_name, count(*) AS n_versions, count(*) FILTER (current_stage = 'Production') AS n_production
  FROM model_versions GROUP BY ALL
) LEFT JOIN {{production_versions}} USING (model_name)
