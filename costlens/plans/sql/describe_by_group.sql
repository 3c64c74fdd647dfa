SELECT device, count(*) AS count, round_even(avg(latency), 3) AS mean, round_even(stddev_samp(latency), 3) AS std,
       round_even(min(latency), 3) AS min, round_even(quantile_cont(latency, 0.25), 3) AS q25,
       round_even(quantile_cont(latency, 0.5), 3) AS median, round_even(quantile_cont(latency, 0.75), 3) AS q75,
       round_even(max(latency), 3) AS max
FROM cell_results
WHERE latency IS NOT NULL AND (isfinite(latency) OR isinf(latency)) AND latency > 0 AND device IS NOT NULL
GROUP BY device
