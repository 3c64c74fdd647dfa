SELECT search_space, dataset, arch_id, device, latency, energy, CAST(NULL AS BIGINT) AS block_id, CAST(NULL AS VARCHAR) AS block_name
FROM cell_results
UNION ALL
SELECT search_space, NULL, NULL, device, latency, energy, block_id, block_name FROM block_results
