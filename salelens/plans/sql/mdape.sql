-- Each saved model's median percentage error on the test sales.
-- uses: model_metrics
SELECT model_id, target, mdape FROM model_metrics
