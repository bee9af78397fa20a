WITH latest AS (
  SELECT instance, metric, regexp_extract(labels, '[{,]feature="([^"]*)"', 1) AS feature, value, scraped_at
  FROM {{finite_samples}}
  WHERE metric IN ('data_drift_flag', 'rental_model_registry_load_satisfied', 'rental_feature_drift_psi')
  QUALIFY row_number() OVER (PARTITION BY instance, metric, feature ORDER BY scraped_at DESC, line_no DESC) = 1
)
SELECT *, max(value) OVER (PARTITION BY metric, feature) AS fleet_max FROM latest
