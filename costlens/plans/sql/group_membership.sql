WITH k AS (SELECT DISTINCT arch_id FROM cell_predictions WHERE model_tag = 'gbt_2026_03')
SELECT CASE WHEN c.arch_id IN (SELECT arch_id FROM k) THEN 'in' ELSE 'out' END AS side, c.dataset, c.arch_id, c.device, c.latency
FROM cell_results c
