SELECT 'latency' AS target, count(*) AS total,
       count(*) FILTER (WHERE (isfinite(latency) OR isinf(latency)) AND latency <= 0) AS non_positive,
       count(*) FILTER (WHERE (isfinite(latency) OR isinf(latency)) AND latency > 0) AS positive
FROM cell_results
UNION ALL
SELECT 'energy', count(*),
       count(*) FILTER (WHERE (isfinite(energy) OR isinf(energy)) AND energy <= 0),
       count(*) FILTER (WHERE (isfinite(energy) OR isinf(energy)) AND energy > 0)
FROM cell_results
