WITH keys AS (SELECT DISTINCT dataset, unnest(map_keys(metrics)) AS key FROM cell_dump),
dev AS (SELECT dataset, substr(key, 1, length(key) - 8) AS device FROM keys WHERE suffix(key, '_latency'))
SELECT dataset, device,
       EXISTS (SELECT 1 FROM keys k WHERE k.dataset = dev.dataset AND k.key = dev.device || '_energy') AS has_energy,
       EXISTS (SELECT 1 FROM keys k WHERE k.dataset = dev.dataset AND k.key = dev.device || '_arithmetic_intensity') AS has_arithmetic_intensity
FROM dev
