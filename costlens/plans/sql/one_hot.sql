WITH cats AS (SELECT list(device ORDER BY device) AS devices FROM (SELECT DISTINCT device FROM cell_results WHERE device IS NOT NULL))
SELECT b.block_id, b.device, list_transform(cats.devices, lambda d: CASE WHEN d = b.device THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS indicators
FROM block_results b, cats
