WITH m AS (
  SELECT dataset, arch_id, device, median(latency) AS latency FROM cell_results
  WHERE isfinite(latency) AND latency > 0 GROUP BY dataset, arch_id, device
), p AS (
  SELECT a.dataset, a.device AS device_a, b.device AS device_b, a.latency AS x, b.latency AS y
  FROM m a JOIN m b ON a.dataset = b.dataset AND a.arch_id = b.arch_id AND a.device < b.device
), r AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY dataset, device_a, device_b, x) - 1) / 2.0 AS rx,
         rank() OVER v + (count(*) OVER (PARTITION BY dataset, device_a, device_b, y) - 1) / 2.0 AS ry
  FROM p WINDOW w AS (PARTITION BY dataset, device_a, device_b ORDER BY x), v AS (PARTITION BY dataset, device_a, device_b ORDER BY y)
)
SELECT dataset, device_a, device_b, count(*) AS architectures,
       CASE WHEN max(rx) > min(rx) AND max(ry) > min(ry) THEN corr(rx, ry) END AS spearman, median(y / x) AS latency_ratio
FROM r GROUP BY ALL
