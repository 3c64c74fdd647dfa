WITH feats AS (SELECT *, coalesce(CASE WHEN isfinite(CAST("input_h" AS DOUBLE)) THEN CAST("input_h" AS DOUBLE) END, 0.0) AS "f_input_h", coalesce(CASE WHEN isfinite(CAST("input_w" AS DOUBLE)) THEN CAST("input_w" AS DOUBLE) END, 0.0) AS "f_input_w", coalesce(CASE WHEN isfinite(CAST("cin" AS DOUBLE)) THEN CAST("cin" AS DOUBLE) END, 0.0) AS "f_cin", coalesce(CASE WHEN isfinite(CAST("cout" AS DOUBLE)) THEN CAST("cout" AS DOUBLE) END, 0.0) AS "f_cout", coalesce(CASE WHEN isfinite(CAST("expansion" AS DOUBLE)) THEN CAST("expansion" AS DOUBLE) END, 0.0) AS "f_expansion", coalesce(CASE WHEN isfinite(CAST("kernel" AS DOUBLE)) THEN CAST("kernel" AS DOUBLE) END, 0.0) AS "f_kernel", coalesce(CASE WHEN isfinite(CAST("stride" AS DOUBLE)) THEN CAST("stride" AS DOUBLE) END, 0.0) AS "f_stride", coalesce(CASE WHEN isfinite(CAST("group" AS DOUBLE)) THEN CAST("group" AS DOUBLE) END, 0.0) AS "f_group", coalesce(CASE WHEN isfinite(CAST("predicted_latency" AS DOUBLE)) THEN CAST("predicted_latency" AS DOUBLE) END, 0.0) AS "f_predicted_latency" FROM field_results),
long AS (
SELECT 'measured_median_ms' AS target, block_id, real_device, CAST(measured_median_ms AS DOUBLE) AS target_value, f_input_h, f_input_w, f_cin, f_cout, f_expansion, f_kernel, f_stride, f_group, f_predicted_latency FROM feats f WHERE isfinite(CAST(measured_median_ms AS DOUBLE))
UNION ALL SELECT 'cpu_per_run_ms' AS target, block_id, real_device, CAST(cpu_per_run_ms AS DOUBLE) AS target_value, f_input_h, f_input_w, f_cin, f_cout, f_expansion, f_kernel, f_stride, f_group, f_predicted_latency FROM feats f WHERE isfinite(CAST(cpu_per_run_ms AS DOUBLE))
UNION ALL SELECT 'pss_delta_kb' AS target, block_id, real_device, CAST(pss_delta_kb AS DOUBLE) AS target_value, f_input_h, f_input_w, f_cin, f_cout, f_expansion, f_kernel, f_stride, f_group, f_predicted_latency FROM feats f WHERE isfinite(CAST(pss_delta_kb AS DOUBLE))
UNION ALL SELECT 'native_heap_delta_kb' AS target, block_id, real_device, CAST(native_heap_delta_kb AS DOUBLE) AS target_value, f_input_h, f_input_w, f_cin, f_cout, f_expansion, f_kernel, f_stride, f_group, f_predicted_latency FROM feats f WHERE isfinite(CAST(native_heap_delta_kb AS DOUBLE))
)
SELECT target, block_id, real_device, target_value, f_input_h AS input_h, f_input_w AS input_w, f_cin AS cin, f_cout AS cout,
       f_expansion AS expansion, f_kernel AS kernel, f_stride AS stride, f_group AS "group", f_predicted_latency AS predicted_latency
FROM long
