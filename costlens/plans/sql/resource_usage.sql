SELECT device_model, block_id, pss_after_kb - pss_before_kb AS pss_delta_kb,
       java_heap_after_kb - java_heap_before_kb AS java_heap_delta_kb,
       native_heap_after_kb - native_heap_before_kb AS native_heap_delta_kb,
       CASE WHEN runs > 0 THEN CAST(cpu_total_ms AS DOUBLE) / runs END AS cpu_per_run_ms,
       CASE WHEN wall_total_ms > 0 THEN cpu_total_ms / wall_total_ms ELSE 0.0 END AS cpu_wall_ratio
FROM field_snapshots
