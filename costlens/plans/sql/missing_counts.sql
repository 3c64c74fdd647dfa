SELECT 'latency' AS column_name, count(*) FILTER (WHERE latency IS NULL OR NOT (isfinite(latency) OR isinf(latency))) AS missing FROM cell_results
UNION ALL SELECT 'energy', count(*) FILTER (WHERE energy IS NULL OR NOT (isfinite(energy) OR isinf(energy))) FROM cell_results
UNION ALL SELECT 'arithmetic_intensity', count(*) FILTER (WHERE arithmetic_intensity IS NULL OR NOT (isfinite(arithmetic_intensity) OR isinf(arithmetic_intensity))) FROM cell_results
UNION ALL SELECT 'arch_name', count(*) FILTER (WHERE arch_name IS NULL) FROM cell_results
UNION ALL SELECT 'base_channels', count(*) FILTER (WHERE base_channels IS NULL) FROM cell_results
UNION ALL SELECT 'num_cells', count(*) FILTER (WHERE num_cells IS NULL) FROM cell_results
