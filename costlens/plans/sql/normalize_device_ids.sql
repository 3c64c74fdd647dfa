SELECT device_model, CASE WHEN contains(lower(device_model), 'lm-g850') OR contains(lower(device_model), 'lg g8x') THEN 'lg_g8x_thinq'
            WHEN contains(lower(device_model), 'redmi note 9 pro') THEN 'redmi_note_9_pro'
            ELSE coalesce(nullif(regexp_replace(regexp_replace(lower(device_model), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'android_device') END AS device_id, count(*) AS runs FROM field_runs GROUP BY device_model
