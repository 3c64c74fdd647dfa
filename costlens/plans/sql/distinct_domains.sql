SELECT row_number() OVER (ORDER BY dataset, device) AS position, dataset, device, count(*) AS rows
FROM cell_results WHERE dataset IS NOT NULL AND device IS NOT NULL
GROUP BY dataset, device
