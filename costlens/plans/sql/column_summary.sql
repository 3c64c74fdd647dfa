WITH long AS (
  SELECT 'measured_mean_ms' AS column_name, CASE WHEN isfinite(CAST(measured_mean_ms AS DOUBLE)) THEN CAST(measured_mean_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_median_ms' AS column_name, CASE WHEN isfinite(CAST(measured_median_ms AS DOUBLE)) THEN CAST(measured_median_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_std_ms' AS column_name, CASE WHEN isfinite(CAST(measured_std_ms AS DOUBLE)) THEN CAST(measured_std_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_q25_ms' AS column_name, CASE WHEN isfinite(CAST(measured_q25_ms AS DOUBLE)) THEN CAST(measured_q25_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_q75_ms' AS column_name, CASE WHEN isfinite(CAST(measured_q75_ms AS DOUBLE)) THEN CAST(measured_q75_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_q90_ms' AS column_name, CASE WHEN isfinite(CAST(measured_q90_ms AS DOUBLE)) THEN CAST(measured_q90_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_min_ms' AS column_name, CASE WHEN isfinite(CAST(measured_min_ms AS DOUBLE)) THEN CAST(measured_min_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'measured_max_ms' AS column_name, CASE WHEN isfinite(CAST(measured_max_ms AS DOUBLE)) THEN CAST(measured_max_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'cpu_total_ms' AS column_name, CASE WHEN isfinite(CAST(cpu_total_ms AS DOUBLE)) THEN CAST(cpu_total_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'cpu_per_run_ms' AS column_name, CASE WHEN isfinite(CAST(cpu_per_run_ms AS DOUBLE)) THEN CAST(cpu_per_run_ms AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'cpu_wall_ratio' AS column_name, CASE WHEN isfinite(CAST(cpu_wall_ratio AS DOUBLE)) THEN CAST(cpu_wall_ratio AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'pss_delta_kb' AS column_name, CASE WHEN isfinite(CAST(pss_delta_kb AS DOUBLE)) THEN CAST(pss_delta_kb AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'java_heap_delta_kb' AS column_name, CASE WHEN isfinite(CAST(java_heap_delta_kb AS DOUBLE)) THEN CAST(java_heap_delta_kb AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'native_heap_delta_kb' AS column_name, CASE WHEN isfinite(CAST(native_heap_delta_kb AS DOUBLE)) THEN CAST(native_heap_delta_kb AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'pss_after_kb' AS column_name, CASE WHEN isfinite(CAST(pss_after_kb AS DOUBLE)) THEN CAST(pss_after_kb AS DOUBLE) END AS value FROM field_results
  UNION ALL SELECT 'native_heap_after_kb' AS column_name, CASE WHEN isfinite(CAST(native_heap_after_kb AS DOUBLE)) THEN CAST(native_heap_after_kb AS DOUBLE) END AS value FROM field_results
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.9) AS q90,
       min(value) AS min, max(value) AS max
FROM long GROUP BY column_name
