WITH u AS (SELECT DISTINCT ON (run_id) * FROM field_runs),
d AS (SELECT CASE WHEN contains(lower(device_model), 'lm-g850') OR contains(lower(device_model), 'lg g8x') THEN 'lg_g8x_thinq'
            WHEN contains(lower(device_model), 'redmi note 9 pro') THEN 'redmi_note_9_pro'
            ELSE coalesce(nullif(regexp_replace(regexp_replace(lower(device_model), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'android_device') END AS device_id, block_id, run_id, elapsed_ns, started_at FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, block_id ORDER BY started_at, run_id) AS rn FROM d),
w AS (SELECT device_id, block_id, rn, elapsed_ns / 1e6 AS ms FROM n WHERE rn <= 60),
m AS (SELECT device_id, block_id, quantile_cont(ms, 0.5) AS median_ms FROM w WHERE rn > 10 GROUP BY device_id, block_id),
r AS (SELECT w.device_id, CAST(w.rn AS BIGINT) AS run_position, w.ms / m.median_ms AS ratio
      FROM w JOIN m ON w.device_id = m.device_id AND w.block_id = m.block_id WHERE m.median_ms > 0 AND w.ms IS NOT NULL)
SELECT device_id, run_position, CASE WHEN run_position <= 10 THEN 'warmup' ELSE 'timed' END AS phase,
       CAST(count(ratio) AS BIGINT) AS blocks, avg(ratio) AS mean_ratio, quantile_cont(ratio, 0.5) AS median_ratio
FROM r GROUP BY device_id, run_position
