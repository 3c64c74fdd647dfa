WITH r AS (SELECT search_space, target, trained_at, best_model, unnest(results) AS res FROM run_reports)
SELECT search_space, target, trained_at, res.model AS model, round_even(res.mae, 3) AS mae, round_even(res.rmse, 3) AS rmse,
       round_even(res.mape_percent, 2) AS mape_percent, coalesce(res.model = best_model, false) AS best
FROM r
