WITH pairs AS (
  SELECT p.model_tag, p.dataset, p.arch_id, p.device, c.latency, p.predicted_latency,
         p.predicted_latency - c.latency AS error, abs(p.predicted_latency - c.latency) AS absolute_error
  FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device
  WHERE p.model_tag = 'mlp_2026_05' AND c.latency IS NOT NULL AND (isfinite(c.latency) OR isinf(c.latency)) AND c.latency > 0
    AND p.predicted_latency IS NOT NULL AND (isfinite(p.predicted_latency) OR isinf(p.predicted_latency))
)
SELECT unnest([0.5, 0.75, 0.9, 0.95, 0.99]::DOUBLE[]) AS quantile,
       unnest(quantile_cont(absolute_error, [0.5, 0.75, 0.9, 0.95, 0.99])) AS absolute_error
FROM pairs
