WITH rows AS (
  SELECT DISTINCT * FROM cell_predictions
  WHERE device = 'kestrel_cpu_v2' AND model_tag = 'mlp_2026_05'
    AND predicted_latency IS NOT NULL AND (isfinite(predicted_latency) OR isinf(predicted_latency)) AND predicted_latency > 0
), edges AS (
  SELECT quantile_cont(predicted_latency, 1.0 / 3.0) AS e1, quantile_cont(predicted_latency, 2.0 / 3.0) AS e2 FROM rows
), tiered AS (
  SELECT r.*, CASE WHEN predicted_latency <= e1 THEN 0 WHEN predicted_latency <= e2 THEN 1 ELSE 2 END AS tier
  FROM rows r, edges
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tier ORDER BY predicted_latency, arch_id, dataset, scored_at) - 1 AS i,
         count(*) OVER (PARTITION BY tier) AS n
  FROM tiered
), picked AS (
  SELECT * FROM numbered
  WHERE n <= 8
     OR (tier = 0 AND i < 8)
     OR (tier = 1 AND i >= greatest(0, n // 2 - 4) AND i < greatest(0, n // 2 - 4) + 8)
     OR (tier = 2 AND i >= n - 8)
)
SELECT row_number() OVER (ORDER BY tier, predicted_latency, arch_id, dataset, scored_at) AS position,
       CASE tier WHEN 0 THEN 'fast' WHEN 1 THEN 'medium' ELSE 'slow' END AS latency_group,
       dataset, arch_id, device, predicted_latency
FROM picked
