WITH d AS (SELECT DISTINCT ON (first_id, metric) * FROM block_dump),
e AS (SELECT metric, first_id, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS idx FROM d),
lat AS (SELECT substr(metric, 1, length(metric) - 8) AS device, first_id + idx AS block_id, entry.block_name AS block_name,
               CASE WHEN (isfinite(entry.value) OR isinf(entry.value)) THEN entry.value END AS latency
        FROM e WHERE suffix(metric, '_latency')),
en AS (SELECT substr(metric, 1, length(metric) - 7) AS device, entry.block_name AS block_name,
              first(CASE WHEN (isfinite(entry.value) OR isinf(entry.value)) THEN entry.value END ORDER BY first_id + idx) AS energy
       FROM e WHERE suffix(metric, '_energy') AND entry.block_name IS NOT NULL GROUP BY 1, 2)
SELECT lat.device, lat.block_name, lat.latency, en.energy
FROM lat LEFT JOIN en ON lat.device = en.device AND lat.block_name = en.block_name
