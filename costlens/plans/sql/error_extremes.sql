WITH pairs AS (
  SELECT p.model_tag, p.dataset, p.arch_id, p.device, c.latency, p.predicted_latency,
         p.predicted_latency - c.latency AS error, abs(p.predicted_latency - c.latency) AS absolute_error
  FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device
  WHERE p.model_tag = 'mlp_2026_05' AND c.latency IS NOT NULL AND (isfinite(c.latency) OR isinf(c.latency)) AND c.latency > 0
    AND p.predicted_latency IS NOT NULL AND (isfinite(p.predicted_latency) OR isinf(p.predicted_latency))
), d AS (
  SELECT device, avg(absolute_error) AS mae FROM pairs WHERE device IS NOT NULL GROUP BY device
), s AS (
  SELECT dataset, avg(absolute_error) AS mae FROM pairs WHERE dataset IS NOT NULL GROUP BY dataset
)
SELECT (SELECT device FROM d ORDER BY mae DESC, device LIMIT 1) AS worst_device,
       (SELECT mae FROM d ORDER BY mae DESC, device LIMIT 1) AS worst_device_mae,
       (SELECT device FROM d ORDER BY mae, device LIMIT 1) AS best_device,
       (SELECT mae FROM d ORDER BY mae, device LIMIT 1) AS best_device_mae,
       (SELECT dataset FROM s ORDER BY mae DESC, dataset LIMIT 1) AS worst_dataset,
       (SELECT mae FROM s ORDER BY mae DESC, dataset LIMIT 1) AS worst_dataset_mae
