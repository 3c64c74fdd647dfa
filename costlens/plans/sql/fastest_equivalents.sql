WITH m AS (
  SELECT dataset, device, base_channels, num_cells, num_classes, arch_id, arch_str, median(latency) AS latency,
         regexp_extract_all(arch_str, '[a-z0-9_]+~') AS o
  FROM cell_results
  WHERE isfinite(latency) AND latency > 0
    AND regexp_full_match(arch_str, '\|[a-z0-9_]+~0\|\+\|[a-z0-9_]+~0\|[a-z0-9_]+~1\|\+\|[a-z0-9_]+~0\|[a-z0-9_]+~1\|[a-z0-9_]+~2\|')
    AND num_classes IS NOT NULL AND base_channels IS NOT NULL AND num_cells IS NOT NULL AND arch_id IS NOT NULL AND dataset IS NOT NULL AND device IS NOT NULL
  GROUP BY ALL
), n1 AS (
  SELECT *, ['x'] AS a, CASE o[1] WHEN 'none~' THEN [] WHEN 'skip_connect~' THEN ['x'] ELSE [o[1] || '<x>'] END AS b FROM m
), n2 AS (
  SELECT *, list_sort(list_concat(
    CASE o[2] WHEN 'none~' THEN [] WHEN 'skip_connect~' THEN a ELSE [o[2] || '<x>'] END,
    CASE WHEN o[3] = 'none~' OR len(b) = 0 THEN [] WHEN o[3] = 'skip_connect~' THEN b ELSE [o[3] || '<' || array_to_string(b, ' ') || '>'] END)) AS c
  FROM n1
), n3 AS (
  SELECT *, array_to_string(list_sort(list_concat(
    CASE o[4] WHEN 'none~' THEN [] WHEN 'skip_connect~' THEN a ELSE [o[4] || '<x>'] END,
    CASE WHEN o[5] = 'none~' OR len(b) = 0 THEN [] WHEN o[5] = 'skip_connect~' THEN b ELSE [o[5] || '<' || array_to_string(b, ' ') || '>'] END,
    CASE WHEN o[6] = 'none~' OR len(c) = 0 THEN [] WHEN o[6] = 'skip_connect~' THEN c ELSE [o[6] || '<' || array_to_string(c, ' ') || '>'] END)), ' ') AS f
  FROM n2
)
SELECT dataset, device, base_channels, num_cells, num_classes, arch_id, arch_str, latency, count(*) OVER w AS equivalents,
       first_value(arch_id) OVER (w ORDER BY latency, arch_id) AS fastest_arch_id, min(latency) OVER w AS fastest_latency, latency / min(latency) OVER w AS speedup
FROM n3 WINDOW w AS (PARTITION BY dataset, device, base_channels, num_cells, num_classes, f)
