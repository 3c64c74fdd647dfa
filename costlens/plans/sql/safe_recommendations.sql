WITH p AS (SELECT DISTINCT * FROM cell_predictions WHERE model_tag = 'mlp_2026_05'),
r AS (
  SELECT p.device, 'latency' AS target, latency / predicted_latency AS ratio FROM p JOIN cell_results c USING (dataset, arch_id, device)
  WHERE isfinite(latency) AND latency > 0 AND isfinite(predicted_latency) AND predicted_latency > 0
  UNION ALL
  SELECT p.device, 'energy', energy / predicted_energy FROM p JOIN cell_results c USING (dataset, arch_id, device)
  WHERE isfinite(energy) AND energy > 0 AND isfinite(predicted_energy) AND predicted_energy > 0
), n AS (
  SELECT *, row_number() OVER (PARTITION BY device, target ORDER BY ratio) AS i, count(*) OVER (PARTITION BY device, target) AS n FROM r
), f AS (
  SELECT device, max(ratio) FILTER (target = 'latency') AS fl, max(ratio) FILTER (target = 'energy') AS fe
  FROM n WHERE i = (90 * (n + 1) + 99) // 100 GROUP BY device
), s AS (
  SELECT *, predicted_latency * fl AS safe_latency, predicted_energy * fe AS safe_energy FROM p JOIN f USING (device)
  WHERE isfinite(predicted_latency) AND predicted_latency > 0 AND isfinite(predicted_energy) AND predicted_energy > 0
), x AS (
  SELECT device, row_number() OVER (PARTITION BY device ORDER BY safe_latency, safe_energy, arch_id, dataset, scored_at) AS position,
         dataset, arch_id, predicted_latency, predicted_energy, safe_latency, safe_energy
  FROM s WHERE safe_latency <= 5 AND safe_energy <= 20
)
SELECT * FROM x WHERE position <= 10
