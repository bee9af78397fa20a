WITH described AS (
  SELECT *, concat_ws(' ',
    'trees=' || params['n_estimators'], 'depth=' || params['max_depth'], 'lr=' || params['learning_rate'],
    coalesce('test RMSE ' || try_cast(metrics['test_rmse']::VARCHAR AS DECIMAL(30, 2)),
      'RMSE ' || try_cast(metrics['rmse']::VARCHAR AS DECIMAL(30, 2)))) AS facts,
    regexp_full_match(lower(coalesce(run_name, '')),
      '\s*([a-z]+-[a-z]+-\d+|run\d+|run_\d{4}-\d{2}-\d{2}.*|untitled.*)?\s*') AS renamed
  FROM {{classified_runs}}
)
SELECT run_id,
  if(renamed, stage || '__' || algo || '__' || strftime(make_timestamp(start_time * 1000), '%y%m%d%H'), run_name)
    AS run_name,
  renamed, stage, algo,
  [x FOR x IN [tags['dataset_hash'], params['dataset_hash'], tags['data_hash'], 'unknown'] IF x != ''][1][:12]
    AS dataset_hash,
  if(tags['author'] != '', tags['author'], 'unknown') AS author,
  [x FOR x IN [tags['git_commit'], params['git_commit'], 'unknown'] IF x != ''][1] AS git_commit,
  if(length(trim(tags['note'], E' \t\r\n')) > 5 OR facts = '', tags['note'], algo || ' run. ' || facts) AS note
FROM described
