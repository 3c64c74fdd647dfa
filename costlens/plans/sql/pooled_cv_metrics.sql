WITH pairs AS (
  SELECT p.model_tag, c.latency, p.predicted_latency - c.latency AS error
  FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device
  WHERE p.model_tag = 'mlp_2026_05' AND c.latency IS NOT NULL AND (isfinite(c.latency) OR isinf(c.latency))
    AND p.predicted_latency IS NOT NULL AND (isfinite(p.predicted_latency) OR isinf(p.predicted_latency))
)
SELECT model_tag, count(*) AS rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       CASE WHEN var_pop(latency) * count(*) <> 0 THEN 1 - sum(error * error) / (var_pop(latency) * count(*)) END AS r2,
       100 * avg(CASE WHEN latency <> 0 THEN abs(error) / latency END) AS mape_percent
FROM pairs GROUP BY model_tag
