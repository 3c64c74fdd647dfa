WITH e AS (
  SELECT block_id, real_device, predicted_latency, measured_median_ms,
         CASE WHEN isfinite(predicted_latency) OR isinf(predicted_latency) THEN predicted_latency END AS p,
         CASE WHEN isfinite(measured_median_ms) OR isinf(measured_median_ms) THEN measured_median_ms END AS m
  FROM field_results
)
SELECT block_id, real_device, predicted_latency, measured_median_ms, p - m AS error, abs(p - m) AS absolute_error,
       (p - m) * (p - m) AS squared_error, CASE WHEN m <> 0 THEN 100 * abs(p - m) / m END AS percentage_error
FROM e
