WITH valid AS (
  SELECT device, latency FROM cell_results
  WHERE latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0 AND device IS NOT NULL
), q AS (
  SELECT device, quantile_cont(latency, 0.25) AS q1, quantile_cont(latency, 0.5) AS median,
         quantile_cont(latency, 0.75) AS q3
  FROM valid GROUP BY device
)
SELECT q.device, count(*) AS rows, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.latency) FILTER (WHERE v.latency >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.latency) FILTER (WHERE v.latency <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.latency < q.q1 - 1.5 * (q.q3 - q.q1) OR v.latency > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM valid v JOIN q USING (device)
GROUP BY q.device, q.q1, q.median, q.q3
