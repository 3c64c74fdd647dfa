WITH b AS (SELECT
  (SELECT quantile_cont(latency, 0.75) FROM cell_results WHERE latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0) AS latency_budget,
  (SELECT quantile_cont(energy, 0.75) FROM cell_results WHERE energy IS NOT NULL AND (isfinite(energy) OR isinf(energy)) AND energy > 0) AS energy_budget),
p AS (
  SELECT p.model_tag, p.device,
         coalesce(p.predicted_latency > 0 AND p.predicted_latency <= b.latency_budget
                  AND p.predicted_energy > 0 AND p.predicted_energy <= b.energy_budget, false) AS says,
         c.latency <= b.latency_budget AND c.energy <= b.energy_budget AS fits
  FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device, b
  WHERE (isfinite(c.latency) OR isinf(c.latency)) AND c.latency > 0 AND (isfinite(c.energy) OR isinf(c.energy)) AND c.energy > 0
), n AS (
  SELECT model_tag, device, count(*) AS pairs, count(*) FILTER (says) AS predicted_fit, count(*) FILTER (fits) AS measured_fit,
         count(*) FILTER (says AND fits) AS both_fit
  FROM p GROUP BY model_tag, device
)
SELECT *, both_fit / nullif(predicted_fit, 0) AS precision, both_fit / nullif(measured_fit, 0) AS recall FROM n
