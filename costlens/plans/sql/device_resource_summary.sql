SELECT real_device, count(*) AS rows,
       quantile_cont(CASE WHEN isfinite(measured_median_ms) THEN measured_median_ms END, 0.5) AS median_latency_ms,
       quantile_cont(CASE WHEN isfinite(cpu_per_run_ms) THEN cpu_per_run_ms END, 0.5) AS median_cpu_per_run_ms,
       quantile_cont(CAST(pss_delta_kb AS DOUBLE), 0.5) AS median_pss_delta_kb,
       quantile_cont(CAST(native_heap_delta_kb AS DOUBLE), 0.5) AS median_native_heap_delta_kb
FROM field_results WHERE real_device IS NOT NULL GROUP BY real_device
