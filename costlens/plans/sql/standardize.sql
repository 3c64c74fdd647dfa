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
)
SELECT dataset, arch_id, device,
       CASE WHEN stddev_pop(CAST(base_channels AS DOUBLE)) OVER () <> 0 THEN (CAST(base_channels AS DOUBLE) - avg(CAST(base_channels AS DOUBLE)) OVER ()) / stddev_pop(CAST(base_channels AS DOUBLE)) OVER () ELSE 0.0 END AS base_channels,
       CASE WHEN stddev_pop(CAST(num_cells AS DOUBLE)) OVER () <> 0 THEN (CAST(num_cells AS DOUBLE) - avg(CAST(num_cells AS DOUBLE)) OVER ()) / stddev_pop(CAST(num_cells AS DOUBLE)) OVER () ELSE 0.0 END AS num_cells,
       CASE WHEN stddev_pop(CAST(num_classes AS DOUBLE)) OVER () <> 0 THEN (CAST(num_classes AS DOUBLE) - avg(CAST(num_classes AS DOUBLE)) OVER ()) / stddev_pop(CAST(num_classes AS DOUBLE)) OVER () ELSE 0.0 END AS num_classes,
       CASE WHEN stddev_pop(CAST(op_count_avg_pool_3x3 AS DOUBLE)) OVER () <> 0 THEN (CAST(op_count_avg_pool_3x3 AS DOUBLE) - avg(CAST(op_count_avg_pool_3x3 AS DOUBLE)) OVER ()) / stddev_pop(CAST(op_count_avg_pool_3x3 AS DOUBLE)) OVER () ELSE 0.0 END AS op_count_avg_pool_3x3,
       CASE WHEN stddev_pop(CAST(op_count_nor_conv_1x1 AS DOUBLE)) OVER () <> 0 THEN (CAST(op_count_nor_conv_1x1 AS DOUBLE) - avg(CAST(op_count_nor_conv_1x1 AS DOUBLE)) OVER ()) / stddev_pop(CAST(op_count_nor_conv_1x1 AS DOUBLE)) OVER () ELSE 0.0 END AS op_count_nor_conv_1x1,
       CASE WHEN stddev_pop(CAST(op_count_nor_conv_3x3 AS DOUBLE)) OVER () <> 0 THEN (CAST(op_count_nor_conv_3x3 AS DOUBLE) - avg(CAST(op_count_nor_conv_3x3 AS DOUBLE)) OVER ()) / stddev_pop(CAST(op_count_nor_conv_3x3 AS DOUBLE)) OVER () ELSE 0.0 END AS op_count_nor_conv_3x3,
       CASE WHEN stddev_pop(CAST(op_count_skip_connect AS DOUBLE)) OVER () <> 0 THEN (CAST(op_count_skip_connect AS DOUBLE) - avg(CAST(op_count_skip_connect AS DOUBLE)) OVER ()) / stddev_pop(CAST(op_count_skip_connect AS DOUBLE)) OVER () ELSE 0.0 END AS op_count_skip_connect,
       CASE WHEN stddev_pop(CAST(op_count_none AS DOUBLE)) OVER () <> 0 THEN (CAST(op_count_none AS DOUBLE) - avg(CAST(op_count_none AS DOUBLE)) OVER ()) / stddev_pop(CAST(op_count_none AS DOUBLE)) OVER () ELSE 0.0 END AS op_count_none
FROM u
