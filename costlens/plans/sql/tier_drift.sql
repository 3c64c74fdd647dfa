WITH r AS (
  SELECT real_device, latency_group AS predicted_tier, measured_median_ms AS m
  FROM field_results
  WHERE real_device IS NOT NULL AND latency_group IN ('fast', 'medium', 'slow')
    AND measured_median_ms IS NOT NULL AND isfinite(measured_median_ms)
), edges AS (
  SELECT real_device, quantile_cont(m, 1.0 / 3.0) AS e1, quantile_cont(m, 2.0 / 3.0) AS e2 FROM r GROUP BY real_device
), tagged AS (
  SELECT r.real_device, r.predicted_tier,
         CASE WHEN m <= e1 THEN 0 WHEN m <= e2 THEN 1 ELSE 2 END AS m_ord,
         CASE r.predicted_tier WHEN 'fast' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END AS p_ord
  FROM r JOIN edges USING (real_device)
), pairs AS (
  SELECT real_device, predicted_tier, m_ord, p_ord, count(*) AS n FROM tagged GROUP BY real_device, predicted_tier, m_ord, p_ord
)
SELECT real_device, predicted_tier,
       CASE m_ord WHEN 0 THEN 'fast' WHEN 1 THEN 'medium' ELSE 'slow' END AS measured_tier,
       CAST(m_ord - p_ord AS BIGINT) AS tier_shift,
       CAST(n AS BIGINT) AS rows,
       n / sum(n) OVER (PARTITION BY real_device) AS share,
       CAST(sum(n) OVER (PARTITION BY real_device) AS BIGINT) AS phone_rows,
       sum(CASE WHEN m_ord = p_ord THEN n ELSE 0 END) OVER (PARTITION BY real_device) / sum(n) OVER (PARTITION BY real_device) AS agreement
FROM pairs
