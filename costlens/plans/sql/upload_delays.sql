WITH u AS (SELECT DISTINCT ON (run_id) * FROM field_runs),
d AS (SELECT CASE WHEN contains(lower(device_model), 'lm-g850') OR contains(lower(device_model), 'lg g8x') THEN 'lg_g8x_thinq'
            WHEN contains(lower(device_model), 'redmi note 9 pro') THEN 'redmi_note_9_pro'
            ELSE coalesce(nullif(regexp_replace(regexp_replace(lower(device_model), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'android_device') END AS device_id,
             (epoch_us(uploaded_at) - epoch_us(started_at)) / 1e6 AS delay_s FROM u),
v AS (SELECT * FROM d WHERE delay_s IS NOT NULL)
SELECT device_id, CAST(count(*) AS BIGINT) AS runs, avg(delay_s) AS mean_delay_s,
       quantile_cont(delay_s, 0.5) AS median_delay_s, quantile_cont(delay_s, 0.9) AS q90_delay_s,
       quantile_cont(delay_s, 0.99) AS q99_delay_s, max(delay_s) AS max_delay_s,
       CAST(count(*) FILTER (WHERE delay_s > 24 * 3600.0) AS BIGINT) AS late_runs,
       count(*) FILTER (WHERE delay_s > 24 * 3600.0) / count(*) AS late_share
FROM v GROUP BY device_id
