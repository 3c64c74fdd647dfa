WITH u AS (SELECT DISTINCT ON (run_id) * FROM field_runs),
d AS (SELECT CASE WHEN contains(lower(device_model), 'lm-g850') OR contains(lower(device_model), 'lg g8x') THEN 'lg_g8x_thinq'
            WHEN contains(lower(device_model), 'redmi note 9 pro') THEN 'redmi_note_9_pro'
            ELSE coalesce(nullif(regexp_replace(regexp_replace(lower(device_model), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'android_device') END AS device_id, block_id, run_id, elapsed_ns, started_at FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, block_id ORDER BY started_at, run_id) AS rn FROM d),
t AS (SELECT device_id, block_id, elapsed_ns / 1e6 AS ms FROM n WHERE rn > 10 AND rn <= 60)
SELECT device_id, block_id, count(*) AS timed_runs, sum(ms) AS sum_ms, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS median_ms,
       stddev_pop(ms) AS std_ms, quantile_cont(ms, 0.25) AS q25_ms, quantile_cont(ms, 0.75) AS q75_ms,
       quantile_cont(ms, 0.9) AS q90_ms, min(ms) AS min_ms, max(ms) AS max_ms
FROM t GROUP BY device_id, block_id
