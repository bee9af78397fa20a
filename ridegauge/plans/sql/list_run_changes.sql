WITH proposed AS (
  UNPIVOT {{cleaned_runs}} ON run_name, stage, algo, dataset_hash, author, git_commit, note
  INTO NAME name VALUE new_value
)
SELECT run_id, if(name = 'run_name', name, 'tags.' || name) AS field,
  if(name = 'run_name', run_name, tags[name]) AS old_value, new_value
FROM proposed JOIN tracking_runs USING (run_id) WHERE old_value IS DISTINCT FROM new_value
