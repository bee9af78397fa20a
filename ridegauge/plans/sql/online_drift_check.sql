WITH latest AS (
  FROM (SELECT DISTINCT * FROM prediction_log)
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY logged_at DESC, request_id DESC, record_no DESC) <= 500
), held_out AS (SELECT DISTINCT * FROM scored_hours WHERE yr = 0), scored_cities AS (
  SELECT city_id FROM latest WHERE isfinite(prediction)
  INTERSECT SELECT city_id FROM held_out WHERE isfinite(prediction)
), samples AS (
  SELECT city_id AS grp, column_name, true AS is_current, value FROM {{logged_values}}
  SEMI JOIN (FROM latest WHERE isfinite(prediction) OR city_id NOT IN (FROM scored_cities))
    USING (request_id, record_no)
  UNION ALL SELECT city_id, column_name, false, value FROM {{reference_values}}
  SEMI JOIN (FROM held_out WHERE isfinite(prediction) OR city_id NOT IN (FROM scored_cities)) USING (score_id)
), tallies AS (
  SELECT grp, count(*)::INT AS total_features, (count(*) FILTER (significant))::INT AS drifted_features
  FROM {{two_samples}} GROUP BY grp HAVING bool_or(column_name != 'prediction')
)
SELECT city_id, CASE WHEN n_current < 30 THEN 'too_few_rows' WHEN grp IS NULL THEN 'no_overlap' ELSE 'ok' END AS status,
  n_current, total_features, drifted_features, round(drifted_features / total_features, 3) AS share_drifted,
  2 * drifted_features >= total_features AS dataset_drift
FROM (SELECT city_id, count(*)::INT AS n_current FROM latest GROUP BY ALL)
LEFT JOIN tallies ON grp = city_id AND n_current >= 30
