WITH e AS (SELECT search_space, target, trained_at, unnest(results) AS res FROM run_reports),
f AS (
  SELECT search_space, target, trained_at, res.model AS model, res.mae AS mae, res.rmse AS rmse,
         CASE res.model WHEN 'linear_regression' THEN 0 WHEN 'gradient_boosting' THEN 1 WHEN 'mlp' THEN 2 ELSE 3 END AS ord
  FROM e WHERE res.mae IS NOT NULL
)
SELECT search_space, target, first(model ORDER BY mae, ord, trained_at) AS model, min(mae) AS mae,
       first(rmse ORDER BY mae, ord, trained_at) AS rmse, first(trained_at ORDER BY mae, ord, trained_at) AS trained_at
FROM f GROUP BY search_space, target
