WITH e AS (
  SELECT *, CASE WHEN isfinite(predicted_latency) THEN predicted_latency END AS p,
         CASE WHEN isfinite(measured_median_ms) THEN measured_median_ms END AS m
  FROM field_results
), c AS (SELECT p, m FROM e WHERE p IS NOT NULL AND m IS NOT NULL),
pr AS (SELECT p, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r FROM c),
mr AS (SELECT m, rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2.0 AS r FROM c),
pd AS (SELECT DISTINCT p, r FROM pr), md AS (SELECT DISTINCT m, r FROM mr)
SELECT e.block_id, e.real_device, e.predicted_latency, e.measured_median_ms,
       CASE WHEN e.p IS NOT NULL AND e.m IS NOT NULL THEN pd.r END AS predicted_rank,
       CASE WHEN e.p IS NOT NULL AND e.m IS NOT NULL THEN md.r END AS measured_rank,
       CASE WHEN e.p IS NOT NULL AND e.m IS NOT NULL THEN abs(pd.r - md.r) END AS rank_difference
FROM e LEFT JOIN pd ON e.p = pd.p LEFT JOIN md ON e.m = md.m
