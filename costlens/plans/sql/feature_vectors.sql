WITH u AS (
  SELECT *,
         CAST(len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'avg_pool_3x3')) AS DOUBLE) AS op_count_avg_pool_3x3,
         CAST(len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_1x1')) AS DOUBLE) AS op_count_nor_conv_1x1,
         CAST(len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_3x3')) AS DOUBLE) AS op_count_nor_conv_3x3,
         CAST(len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'skip_connect')) AS DOUBLE) AS op_count_skip_connect,
         CAST(len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'none')) AS DOUBLE) AS op_count_none
  FROM cell_results
  WHERE dataset IS NOT NULL AND device IS NOT NULL AND base_channels IS NOT NULL AND num_cells IS NOT NULL
    AND num_classes IS NOT NULL AND arch_str IS NOT NULL AND latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0
), cats AS (
  SELECT (SELECT list(dataset ORDER BY dataset) FROM (SELECT DISTINCT dataset FROM u)) AS datasets,
         (SELECT list(device ORDER BY device) FROM (SELECT DISTINCT device FROM u)) AS devices
)
SELECT u.dataset, u.arch_id, u.device,
       list_concat(list_transform(cats.datasets, lambda d: CASE WHEN d = u.dataset THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
                   list_transform(cats.devices, lambda d: CASE WHEN d = u.device THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
                   [CAST(u.base_channels AS DOUBLE), CAST(u.num_cells AS DOUBLE), CAST(u.num_classes AS DOUBLE),
                    u.op_count_avg_pool_3x3, u.op_count_nor_conv_1x1, u.op_count_nor_conv_3x3, u.op_count_skip_connect, u.op_count_none]) AS features,
       u.latency
FROM u, cats
