WITH m AS (
  SELECT dataset, arch_id, device, latency FROM (SELECT DISTINCT * FROM cell_results) WHERE isfinite(latency) AND latency > 0
), c AS (
  SELECT *, avg(latency) OVER (PARTITION BY dataset, arch_id, device) AS mean FROM m
), d AS (
  SELECT device, count(*) - count(DISTINCT (dataset, arch_id)) AS repeats, sum((latency - mean) * (latency - mean)) AS squares FROM c GROUP BY device
), e AS (
  SELECT model_tag, device, count(*) AS pairs, sqrt(avg((predicted_latency - latency) * (predicted_latency - latency))) AS rmse
  FROM (SELECT DISTINCT * FROM cell_predictions) JOIN m USING (dataset, arch_id, device) WHERE isfinite(predicted_latency) GROUP BY model_tag, device
), n AS (
  SELECT device, repeats, CASE WHEN repeats > 0 THEN sqrt(squares / repeats) END AS noise_rmse FROM d
)
SELECT model_tag, device, pairs, rmse, repeats, noise_rmse, CASE WHEN rmse > 0 THEN noise_rmse * noise_rmse / (rmse * rmse) END AS noise_share
FROM e JOIN n USING (device)
