-- The distinct logged records, with figures that are not finite as nulls.
SELECT DISTINCT * REPLACE (
  if(isfinite(prediction), prediction, NULL) AS prediction, if(isfinite(confidence), confidence, NULL) AS confidence,
  if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms, if(isfinite(temp), temp, NULL) AS temp,
  make_timestamp(epoch_us(logged_at)) AS logged_at
) FROM prediction_log
