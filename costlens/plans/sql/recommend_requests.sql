WITH r AS (
  SELECT dataset, device, arch_id AS request_arch_id, max(latency) AS max_latency, max(energy) AS max_energy
  FROM cell_results WHERE isfinite(latency) AND latency > 0 AND isfinite(energy) AND energy > 0
  GROUP BY ALL
), c AS (
  SELECT DISTINCT * FROM cell_predictions
  WHERE model_tag = 'mlp_2026_05' AND isfinite(predicted_latency) AND predicted_latency > 0 AND isfinite(predicted_energy) AND predicted_energy > 0
), x AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.dataset, r.device, request_arch_id ORDER BY predicted_latency, predicted_energy, c.arch_id, scored_at) AS position,
         c.arch_id, predicted_latency, predicted_energy
  FROM r JOIN c ON r.dataset = c.dataset AND r.device = c.device AND predicted_latency <= max_latency AND predicted_energy <= max_energy
)
SELECT * FROM x WHERE position <= 10
