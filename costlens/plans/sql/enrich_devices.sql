SELECT f.block_id, f.real_device, f.measured_median_ms, p.device_name, p.android_model, p.android_version, p.hardware, p.board_platform
FROM field_results f LEFT JOIN phone_info p ON f.real_device = p.device_id
