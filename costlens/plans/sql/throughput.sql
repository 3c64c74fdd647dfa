WITH a AS (
  SELECT block_id, real_device, input_h, input_w, cin, cout, kernel, measured_median_ms, cpu_per_run_ms, cin * expansion AS expanded_channels,
         CAST(ceil(input_h / stride) AS BIGINT) AS output_h,
         CAST(ceil(input_w / stride) AS BIGINT) AS output_w,
         CASE WHEN "group" <> 0 AND (cin * expansion) % "group" = 0 AND cout % "group" = 0 THEN "group"
              WHEN "group" IS NOT NULL AND cin * expansion IS NOT NULL AND cout IS NOT NULL THEN 1 END AS effective_groups,
         CASE WHEN expansion > 1 THEN cin * cin * expansion WHEN expansion IS NOT NULL AND cin IS NOT NULL THEN 0 END AS expand_params
  FROM field_results
), b AS (
  SELECT *, kernel * kernel * (expanded_channels // effective_groups) * cout AS spatial_params FROM a
), c AS (
  SELECT *, 2 * (input_h * input_w * expand_params + output_h * output_w * spatial_params) AS estimated_flops FROM b
)
SELECT block_id, real_device, estimated_flops,
       CASE WHEN measured_median_ms <> 0 THEN estimated_flops / (measured_median_ms / 1000) / 1e12 END AS measured_tops,
       CASE WHEN cpu_per_run_ms <> 0 THEN estimated_flops / (cpu_per_run_ms / 1000) / 1e12 END AS cpu_tops
FROM c
