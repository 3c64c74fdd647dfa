WITH e AS (
  SELECT *, CASE WHEN isfinite(predicted_latency) THEN predicted_latency END AS p,
         CASE WHEN isfinite(measured_median_ms) THEN measured_median_ms END AS m
  FROM field_results
), c AS (SELECT * FROM e WHERE p IS NOT NULL AND m IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS pr,
             rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2.0 AS mr FROM c)
SELECT (SELECT count(*) FROM e) AS rows,
       (SELECT count(DISTINCT real_device) FROM e) AS devices,
       (SELECT min(benchmark_device) FROM e) AS benchmark_device,
       (SELECT avg(abs(p - m)) FROM c) AS mae,
       (SELECT sqrt(avg((p - m) * (p - m))) FROM c) AS rmse,
       (SELECT quantile_cont(abs(p - m), 0.5) FROM c) AS median_absolute_error,
       (SELECT quantile_cont(CASE WHEN m <> 0 THEN 100 * abs(p - m) / m END, 0.5) FROM c) AS median_relative_error_percent,
       (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(p) <> 0 AND stddev_pop(m) <> 0 THEN covar_pop(p, m) / (stddev_pop(p) * stddev_pop(m)) END FROM c) AS pearson,
       (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(pr) <> 0 AND stddev_pop(mr) <> 0 THEN covar_pop(pr, mr) / (stddev_pop(pr) * stddev_pop(mr)) END FROM r) AS spearman
