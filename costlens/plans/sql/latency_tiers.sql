WITH rows AS (
  SELECT DISTINCT * FROM cell_predictions
  WHERE device = 'kestrel_cpu_v2' AND model_tag = 'mlp_2026_05'
    AND predicted_latency IS NOT NULL AND (isfinite(predicted_latency) OR isinf(predicted_latency)) AND predicted_latency > 0
), edges AS (
  SELECT quantile_cont(predicted_latency, 1.0 / 3.0) AS e1, quantile_cont(predicted_latency, 2.0 / 3.0) AS e2 FROM rows
)
SELECT dataset, arch_id, device, predicted_latency,
       CASE WHEN predicted_latency <= e1 THEN 'fast' WHEN predicted_latency <= e2 THEN 'medium' ELSE 'slow' END AS latency_group,
       CAST(CASE WHEN predicted_latency <= e1 THEN 0 WHEN predicted_latency <= e2 THEN 1 ELSE 2 END AS BIGINT) AS tier_ordinal
FROM rows, edges
