-- Each saved model's root mean squared test error.
-- uses: model_metrics
SELECT model_id, target, rmse_log FROM model_metrics
