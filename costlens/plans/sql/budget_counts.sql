WITH c AS (
  SELECT DISTINCT * FROM cell_predictions
  WHERE model_tag = 'mlp_2026_05' AND isfinite(predicted_latency) AND predicted_latency > 0 AND isfinite(predicted_energy) AND predicted_energy > 0
    AND device IS NOT NULL
), s AS (
  SELECT device, list_sort(list(predicted_latency)) AS l, list_sort(list(predicted_energy)) AS e, count(*) AS n FROM c GROUP BY device
), b AS (
  SELECT device, i * 5 AS latency_level, j * 5 AS energy_level, l[(i * 5 * n + 99) // 100] AS max_latency, e[(j * 5 * n + 99) // 100] AS max_energy
  FROM s, range(1, 21) AS a(i), range(1, 21) AS d(j)
)
SELECT b.*, (SELECT count(*) FROM c WHERE c.device = b.device AND predicted_latency <= max_latency AND predicted_energy <= max_energy) AS candidates
FROM b
