WITH d AS (SELECT DISTINCT ON (first_id, metric) * FROM block_dump),
e AS (SELECT metric, first_id, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS idx FROM d),
lat AS (SELECT substr(metric, 1, length(metric) - 8) AS device, first_id + idx AS block_id, entry.block_name AS block_name,
               CASE WHEN (isfinite(entry.value) OR isinf(entry.value)) THEN entry.value END AS latency
        FROM e WHERE suffix(metric, '_latency')),
en AS (SELECT substr(metric, 1, length(metric) - 7) AS device, entry.block_name AS block_name,
              first(CASE WHEN (isfinite(entry.value) OR isinf(entry.value)) THEN entry.value END ORDER BY first_id + idx) AS energy
       FROM e WHERE suffix(metric, '_energy') AND entry.block_name IS NOT NULL GROUP BY 1, 2)
SELECT 'block_space' AS search_space, lat.block_id, lat.device, lat.latency, en.energy, lat.block_name, CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 1) AS BIGINT) END AS "input_h", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 2) AS BIGINT) END AS "input_w", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 3) AS BIGINT) END AS "cin", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 4) AS BIGINT) END AS "cout", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 5) AS BIGINT) END AS "expansion", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 6) AS BIGINT) END AS "kernel", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 7) AS BIGINT) END AS "stride", CASE WHEN regexp_full_match(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(lat.block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 8) AS BIGINT) END AS "group"
FROM lat LEFT JOIN en ON lat.device = en.device AND lat.block_name = en.block_name
