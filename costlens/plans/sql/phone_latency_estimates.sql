WITH b AS (
  SELECT block_id, median(latency) AS benchmark_latency FROM block_results
  WHERE device = 'kestrel_cpu_v2' AND isfinite(latency) AND latency > 0 GROUP BY block_id
), m AS (
  SELECT real_device, block_id, median(measured_median_ms) AS measured_ms FROM field_results
  WHERE isfinite(measured_median_ms) AND measured_median_ms > 0 GROUP BY real_device, block_id
), f AS (SELECT real_device, median(measured_ms / benchmark_latency) AS factor FROM m JOIN b USING (block_id) GROUP BY real_device)
SELECT f.real_device, b.block_id, benchmark_latency, factor, factor * benchmark_latency AS estimated_ms, measured_ms
FROM f CROSS JOIN b LEFT JOIN m ON m.real_device = f.real_device AND m.block_id = b.block_id
