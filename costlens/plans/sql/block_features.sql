SELECT block_id, device, block_name, CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 1) AS BIGINT) END AS "input_h", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 2) AS BIGINT) END AS "input_w", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 3) AS BIGINT) END AS "cin", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 4) AS BIGINT) END AS "cout", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 5) AS BIGINT) END AS "expansion", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 6) AS BIGINT) END AS "kernel", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 7) AS BIGINT) END AS "stride", CASE WHEN regexp_full_match(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)') THEN TRY_CAST(regexp_extract(block_name, 'ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)', 8) AS BIGINT) END AS "group" FROM block_results
