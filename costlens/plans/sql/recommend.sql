WITH cand AS (
  SELECT DISTINCT model_tag, dataset, arch_id, device, predicted_latency, predicted_energy, scored_at
  FROM cell_predictions
  WHERE model_tag = 'mlp_2026_05'
    AND predicted_latency IS NOT NULL AND (isfinite(predicted_latency) OR isinf(predicted_latency)) AND predicted_latency > 0
    AND predicted_energy IS NOT NULL AND (isfinite(predicted_energy) OR isinf(predicted_energy)) AND predicted_energy > 0
), top AS (
  SELECT * FROM cand ORDER BY predicted_latency, predicted_energy, arch_id, dataset, device, scored_at LIMIT 10
)
SELECT row_number() OVER (ORDER BY predicted_latency, predicted_energy, arch_id, dataset, device, scored_at) AS position,
       dataset, arch_id, device, predicted_latency, predicted_energy
FROM top
