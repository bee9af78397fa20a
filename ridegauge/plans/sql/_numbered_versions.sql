SELECT *, if(regexp_full_match(trim(version), '[+-]?\d+'), try_cast(version AS BIGINT), 0) AS version_no,
  [x FOR x IN [try_cast(tags[prefix || 'test_r2'] AS DOUBLE) FOR prefix IN ['', 'metric.', 'metrics.']]
    IF isfinite(x)][1] AS tagged_r2,
  [x FOR x IN [try_cast(tags[prefix || 'test_rmse'] AS DOUBLE) FOR prefix IN ['', 'metric.', 'metrics.']]
    IF isfinite(x)][1] AS tagged_rmse
FROM model_versions
