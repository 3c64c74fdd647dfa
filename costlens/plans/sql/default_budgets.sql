SELECT
  (SELECT quantile_cont(latency, 0.75) FROM cell_results WHERE latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0) AS latency_budget,
  (SELECT quantile_cont(energy, 0.75) FROM cell_results WHERE energy IS NOT NULL AND (isfinite(energy) OR isinf(energy)) AND energy > 0) AS energy_budget
