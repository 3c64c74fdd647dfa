SELECT DISTINCT real_device, block_id, block_name, latency_group, predicted_latency,
       'models/block_' || CAST(block_id AS VARCHAR) || '.tflite' AS model_asset,
       input_h, input_w, cin, cout, expansion, kernel, stride, "group"
FROM field_results
