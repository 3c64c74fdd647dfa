SELECT model_tag, dataset, arch_id, device, predicted_latency, predicted_energy, scored_at
FROM cell_predictions
WHERE predicted_latency IS NOT NULL AND (isfinite(predicted_latency) OR isinf(predicted_latency)) AND predicted_latency > 0
  AND predicted_energy IS NOT NULL AND (isfinite(predicted_energy) OR isinf(predicted_energy)) AND predicted_energy > 0
