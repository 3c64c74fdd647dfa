WITH e AS (
  SELECT *, CASE WHEN isfinite(predicted_latency) THEN predicted_latency END AS p,
         CASE WHEN isfinite(measured_median_ms) THEN measured_median_ms END AS m
  FROM field_results
)
SELECT row_number() OVER (ORDER BY CASE latency_group WHEN 'fast' THEN 0 WHEN 'medium' THEN 1 WHEN 'slow' THEN 2 ELSE 3 END, latency_group) AS position,
       latency_group, count(*) AS rows, quantile_cont(p, 0.5) AS median_predicted, quantile_cont(m, 0.5) AS median_measured,
       quantile_cont(abs(p - m), 0.5) AS median_absolute_error
FROM e WHERE latency_group IS NOT NULL GROUP BY latency_group
