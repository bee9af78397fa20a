WITH newest AS (
  SELECT experiment_id, run_id, coalesce(lower(tags['dataset_drift']) = 'true', false) AS dataset_drift,
    trunc(if(isfinite(metrics['drifted_features']), metrics['drifted_features'], 0))::BIGINT AS drifted_features,
    trunc(if(isfinite(metrics['total_features']), metrics['total_features'], 0))::BIGINT AS total_features,
    if(isfinite(metrics['share_drifted']), metrics['share_drifted'], 0) AS share_drifted,
    if(tags['generated_at'] != '', tags['generated_at'],
      strftime(make_timestamp(start_time * 1000), '%Y-%m-%dT%H:%M:%SZ')) AS generated_at
  FROM tracking_runs QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
)
SELECT experiment_id, run_id IS NOT NULL AS available, newest.* EXCLUDE (experiment_id)
FROM experiments LEFT JOIN newest USING (experiment_id) WHERE purpose = 'drift'
