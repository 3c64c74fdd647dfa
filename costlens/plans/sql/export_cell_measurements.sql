WITH d AS (SELECT DISTINCT ON (dataset, first_id) * FROM cell_dump),
c AS (SELECT dataset, first_id, metrics, unnest(config) AS cfg, generate_subscripts(config, 1) AS idx FROM d),
k AS (SELECT *, unnest(list_filter(map_keys(metrics), lambda x: suffix(x, '_latency'))) AS key FROM c),
v AS (
  SELECT *, substr(key, 1, length(key) - 8) AS device,
         list_extract(map_extract_value(metrics, key), idx) AS lat,
         list_extract(map_extract_value(metrics, substr(key, 1, length(key) - 8) || '_energy'), idx) AS en,
         list_extract(map_extract_value(metrics, substr(key, 1, length(key) - 8) || '_arithmetic_intensity'), idx) AS ai
  FROM k
)
SELECT 'cell_space' AS search_space, dataset, first_id + idx - 1 AS arch_id, device,
       CASE WHEN (isfinite(lat) OR isinf(lat)) THEN lat END AS latency, CASE WHEN (isfinite(en) OR isinf(en)) THEN en END AS energy,
       CASE WHEN (isfinite(ai) OR isinf(ai)) THEN ai END AS arithmetic_intensity,
       cfg.name AS arch_name, cfg.C AS base_channels, cfg.N AS num_cells, cfg.num_classes AS num_classes, cfg.arch_str AS arch_str,
       CASE WHEN cfg.arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(cfg.arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'avg_pool_3x3')) END AS op_count_avg_pool_3x3,
       CASE WHEN cfg.arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(cfg.arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_1x1')) END AS op_count_nor_conv_1x1,
       CASE WHEN cfg.arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(cfg.arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_3x3')) END AS op_count_nor_conv_3x3,
       CASE WHEN cfg.arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(cfg.arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'skip_connect')) END AS op_count_skip_connect,
       CASE WHEN cfg.arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(cfg.arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'none')) END AS op_count_none
FROM v
