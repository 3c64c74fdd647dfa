WITH p AS (SELECT device, latency, energy FROM cell_results WHERE isfinite(latency) AND isfinite(energy) AND latency > 0 AND energy > 0),
r AS (SELECT *, rank() OVER (PARTITION BY device ORDER BY latency) + (count(*) OVER (PARTITION BY device, latency) - 1) / 2.0 AS lr,
             rank() OVER (PARTITION BY device ORDER BY energy) + (count(*) OVER (PARTITION BY device, energy) - 1) / 2.0 AS er FROM p),
s AS (SELECT device, count(*) AS pairs,
             CASE WHEN min(latency) <> max(latency) AND min(energy) <> max(energy) THEN corr(latency, energy) END AS pearson,
             CASE WHEN min(latency) <> max(latency) AND min(energy) <> max(energy) THEN corr(lr, er) END AS spearman
      FROM r GROUP BY device)
SELECT device, coalesce(pairs, 0) AS pairs, pearson, spearman FROM (SELECT DISTINCT device FROM cell_results) LEFT JOIN s USING (device)
