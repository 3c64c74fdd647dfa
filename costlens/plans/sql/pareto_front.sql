WITH c AS (
  SELECT DISTINCT device, dataset, arch_id, predicted_latency, predicted_energy
  FROM cell_predictions
  WHERE model_tag = 'mlp_2026_05'
    AND predicted_latency IS NOT NULL AND (isfinite(predicted_latency) OR isinf(predicted_latency)) AND predicted_latency > 0
    AND predicted_energy IS NOT NULL AND (isfinite(predicted_energy) OR isinf(predicted_energy)) AND predicted_energy > 0
)
SELECT a.* FROM c a
WHERE a.device IS NOT NULL AND a.dataset IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM c b
  WHERE b.device = a.device AND b.dataset = a.dataset
    AND b.predicted_latency <= a.predicted_latency AND b.predicted_energy <= a.predicted_energy
    AND (b.predicted_latency < a.predicted_latency OR b.predicted_energy < a.predicted_energy)
)
