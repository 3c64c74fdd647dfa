SELECT dataset, arch_id, device, arch_str,
       CASE WHEN arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'avg_pool_3x3')) END AS op_count_avg_pool_3x3,
       CASE WHEN arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_1x1')) END AS op_count_nor_conv_1x1,
       CASE WHEN arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'nor_conv_3x3')) END AS op_count_nor_conv_3x3,
       CASE WHEN arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'skip_connect')) END AS op_count_skip_connect,
       CASE WHEN arch_str IS NOT NULL THEN len(list_filter(regexp_extract_all(arch_str, '([a-z0-9_]+)~\d+', 1), lambda t: t = 'none')) END AS op_count_none
FROM cell_results
