WITH joined AS (
  SELECT p.model_tag, c.latency, c.energy, p.predicted_latency, p.predicted_energy
  FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device
), pairs AS (
  SELECT 'latency' AS target, model_tag, latency AS actual, predicted_latency AS prediction FROM joined
  UNION ALL SELECT 'energy', model_tag, energy, predicted_energy FROM joined
), stats AS (
  SELECT target, model_tag, count(*) AS pairs, avg(abs(actual - prediction)) AS mae,
         sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
         100 * avg(abs(actual - prediction) / actual) AS mape_percent
  FROM pairs
  WHERE actual IS NOT NULL AND (isfinite(actual) OR isinf(actual)) AND actual > 0 AND prediction IS NOT NULL AND (isfinite(prediction) OR isinf(prediction))
  GROUP BY target, model_tag
)
SELECT target, model_tag, pairs, mae, rmse, mape_percent,
       row_number() OVER (PARTITION BY target ORDER BY mae, model_tag) = 1 AS best
FROM stats
