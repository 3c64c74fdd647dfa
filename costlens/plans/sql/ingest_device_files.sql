WITH t AS (
  SELECT *, regexp_extract(source_file, '^validation_(.+?)(_v1)?\.csv$', 1) AS device_id,
         regexp_matches(source_file, '_v1\.csv$') AS older
  FROM field_results
), t2 AS (SELECT * FROM t WHERE device_id <> ''),
choice AS (SELECT device_id, min(CAST(older AS INTEGER)) AS choose_older FROM t2 GROUP BY device_id)
SELECT t2.device_id, source_file, block_id, block_name, benchmark_device, latency_group, predicted_latency,
       measured_mean_ms, measured_median_ms, measured_std_ms, measured_q90_ms, cpu_per_run_ms, pss_delta_kb
FROM t2 JOIN choice USING (device_id) WHERE CAST(older AS INTEGER) = choose_older
