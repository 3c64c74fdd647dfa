WITH u AS (
  SELECT dataset, arch_id, device FROM cell_results
  WHERE dataset IS NOT NULL AND device IS NOT NULL AND base_channels IS NOT NULL AND num_cells IS NOT NULL
    AND num_classes IS NOT NULL AND arch_str IS NOT NULL AND latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0
), folds AS (SELECT DISTINCT device AS held_out_device FROM u)
SELECT f.held_out_device, u.dataset, u.arch_id, u.device,
       CASE WHEN u.device = f.held_out_device THEN 'test' ELSE 'train' END AS role
FROM u, folds f
