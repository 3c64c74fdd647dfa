WITH valid AS (
  SELECT latency, regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1) AS tokens
  FROM cell_results WHERE latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0
), long AS (
  SELECT 'latency' AS column_name, latency AS value FROM valid
  UNION ALL SELECT 'op_count_avg_pool_3x3', CASE WHEN tokens IS NOT NULL THEN len(list_filter(tokens, lambda t: t = 'avg_pool_3x3')) END FROM valid
  UNION ALL SELECT 'op_count_nor_conv_1x1', CASE WHEN tokens IS NOT NULL THEN len(list_filter(tokens, lambda t: t = 'nor_conv_1x1')) END FROM valid
  UNION ALL SELECT 'op_count_nor_conv_3x3', CASE WHEN tokens IS NOT NULL THEN len(list_filter(tokens, lambda t: t = 'nor_conv_3x3')) END FROM valid
  UNION ALL SELECT 'op_count_skip_connect', CASE WHEN tokens IS NOT NULL THEN len(list_filter(tokens, lambda t: t = 'skip_connect')) END FROM valid
  UNION ALL SELECT 'op_count_none', CASE WHEN tokens IS NOT NULL THEN len(list_filter(tokens, lambda t: t = 'none')) END FROM valid
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, CAST(min(value) AS DOUBLE) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       CAST(max(value) AS DOUBLE) AS max
FROM long WHERE value IS NOT NULL GROUP BY column_name
