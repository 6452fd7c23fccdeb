-- The champions' test errors per level of each categorical input.
-- uses: saved_predictions, champion_models, category_levels
SELECT target, feature, level, count(*) AS n, avg(prediction - actual) AS bias,
    sqrt(avg((actual - prediction) ** 2)) AS rmse_log, median(percentage_error) AS mdape,
    sqrt(avg(actual ** 2)) AS baseline_rmse
FROM saved_predictions
SEMI JOIN champion_models USING (model_id)
JOIN category_levels USING (market_hash_name, paint_index, id)
WHERE side = 'test' AND feature IN ('def_index', 'wear_name', 'rarity', 'fade_type')
GROUP BY ALL
