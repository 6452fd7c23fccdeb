-- Every saved model's test errors, lift and rank.
-- uses: saved_predictions
SELECT model_id, target, stage, count(*) AS n_test, sqrt(avg((actual - prediction) ** 2)) AS rmse_log,
    median(percentage_error) AS mdape, sqrt(avg(actual ** 2)) AS baseline_rmse,
    (baseline_rmse - rmse_log) / nullif(baseline_rmse, 0) AS lift,
    (row_number() OVER (PARTITION BY target ORDER BY round(rmse_log, 12), model_id))::INT AS rank
FROM saved_predictions
WHERE side = 'test'
GROUP BY model_id, target, stage
