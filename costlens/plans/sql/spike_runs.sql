WITH u AS (SELECT DISTINCT ON (run_id) * FROM field_runs),
d AS (SELECT CASE WHEN contains(lower(device_model), 'lm-g850') OR contains(lower(device_model), 'lg g8x') THEN 'lg_g8x_thinq'
            WHEN contains(lower(device_model), 'redmi note 9 pro') THEN 'redmi_note_9_pro'
            ELSE coalesce(nullif(regexp_replace(regexp_replace(lower(device_model), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'android_device') END AS device_id, block_id, run_id, elapsed_ns, started_at FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, block_id ORDER BY started_at, run_id) AS rn FROM d),
t AS (SELECT * FROM n WHERE rn > 10 AND rn <= 60),
q AS (SELECT device_id, block_id, quantile_cont(elapsed_ns::DOUBLE, 0.25) AS q1, quantile_cont(elapsed_ns::DOUBLE, 0.5) AS med,
             quantile_cont(elapsed_ns::DOUBLE, 0.75) AS q3 FROM t GROUP BY device_id, block_id),
w AS (SELECT device_id, block_id, med, max(elapsed_ns) AS whisker FROM t JOIN q USING (device_id, block_id)
      WHERE elapsed_ns <= q3 + 1.5 * (q3 - q1) GROUP BY device_id, block_id, med)
SELECT device_id, block_id, run_id, started_at, elapsed_ns / 1e6 AS elapsed_ms, med / 1e6 AS median_ms, whisker / 1e6 AS upper_whisker_ms
FROM t JOIN w USING (device_id, block_id) WHERE elapsed_ns > whisker
