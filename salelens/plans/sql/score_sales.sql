-- The champions' multipliers and fair prices.
-- uses: saved_predictions, champion_models
SELECT target, model_id, market_hash_name, paint_index, id, price, prediction, exp(prediction) AS multiplier,
    exp(prediction) * reference_price AS fair_price
FROM saved_predictions SEMI JOIN champion_models USING (model_id)
