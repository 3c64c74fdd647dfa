SELECT dataset, arch_id, device, base_channels, num_cells, num_classes, arch_str, latency, energy
FROM cell_results
WHERE dataset IS NOT NULL AND device IS NOT NULL AND base_channels IS NOT NULL AND num_cells IS NOT NULL
  AND num_classes IS NOT NULL AND arch_str IS NOT NULL
