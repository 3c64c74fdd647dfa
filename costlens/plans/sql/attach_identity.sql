SELECT p.model_tag, p.dataset, p.arch_id, p.device, c.latency, c.energy, p.predicted_latency, p.predicted_energy
FROM cell_predictions p JOIN cell_results c ON p.dataset = c.dataset AND p.arch_id = c.arch_id AND p.device = c.device
