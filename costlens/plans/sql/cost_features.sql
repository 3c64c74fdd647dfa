WITH a AS (
  SELECT block_id, real_device, input_h, input_w, cin, cout, kernel, cin * expansion AS expanded_channels,
         CAST(ceil(input_h / stride) AS BIGINT) AS output_h,
         CAST(ceil(input_w / stride) AS BIGINT) AS output_w,
         CASE WHEN "group" <> 0 AND (cin * expansion) % "group" = 0 AND cout % "group" = 0 THEN "group"
              WHEN "group" IS NOT NULL AND cin * expansion IS NOT NULL AND cout IS NOT NULL THEN 1 END AS effective_groups,
         CASE WHEN expansion > 1 THEN cin * cin * expansion WHEN expansion IS NOT NULL AND cin IS NOT NULL THEN 0 END AS expand_params
  FROM field_results
), b AS (
  SELECT *, kernel * kernel * (expanded_channels // effective_groups) * cout AS spatial_params FROM a
), c AS (
  SELECT *, input_h * input_w * expand_params AS expand_macs, output_h * output_w * spatial_params AS spatial_macs FROM b
)
SELECT block_id, real_device, expanded_channels, output_h, output_w, effective_groups, expand_macs, spatial_macs,
       expand_macs + spatial_macs AS estimated_macs, 2 * (expand_macs + spatial_macs) AS estimated_flops,
       expand_params + spatial_params AS estimated_params,
       CASE WHEN input_h * input_w <> 0 THEN CAST(expand_macs + spatial_macs AS DOUBLE) / (input_h * input_w) END AS macs_per_input_pixel
FROM c
