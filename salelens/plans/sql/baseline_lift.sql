-- Each saved model's lift over predicting 0.
-- uses: model_metrics
SELECT model_id, target, baseline_rmse, lift FROM model_metrics
