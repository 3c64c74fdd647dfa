WITH r AS (SELECT row_number() OVER () AS rid, * FROM run_reports WHERE len(results) > 0),
e AS (SELECT rid, unnest(results) AS res, generate_subscripts(results, 1) AS i FROM r),
agg AS (
  SELECT rid,
         first(res.model ORDER BY res.mae, i) FILTER (WHERE res.mae IS NOT NULL) AS best_model,
         min(res.mae) AS best_mae,
         first(res.mae ORDER BY i) FILTER (WHERE res.model = 'linear_regression') AS lin,
         first(res.mae ORDER BY i) FILTER (WHERE res.model = 'gradient_boosting') AS gb,
         first(res.mae ORDER BY i) FILTER (WHERE res.model = 'mlp') AS mlp
  FROM e GROUP BY rid
)
SELECT r.search_space, r.target, r.trained_at, a.best_model, a.best_mae,
       CASE WHEN a.best_mae <> 0 THEN a.lin / a.best_mae END AS linear_ratio,
       abs(a.gb - a.mlp) AS boosting_mlp_gap,
       CASE WHEN least(a.gb, a.mlp) <> 0 THEN 100 * abs(a.gb - a.mlp) / least(a.gb, a.mlp) END AS gap_percent
FROM r JOIN agg a USING (rid)
