-- Every saved model's prediction for every usable sale.
-- uses: split_sales, input_values, model_terms
SELECT sales.*, model_id, stage, intercept + coalesce(contribution, 0) AS prediction,
    abs(exp(actual) - exp(prediction)) / exp(actual) AS percentage_error
FROM (
    SELECT market_hash_name, paint_index, id, price, side, sold_month, unnest(['target_b', 'target_c']) AS target,
        unnest([target_b, target_c]) AS actual, unnest([ref_base_price, ref_predicted_price]) AS reference_price
    FROM split_sales
) AS sales
JOIN saved_models USING (target)
LEFT JOIN (
    SELECT model_id, market_hash_name, paint_index, id,
        sum(weight * (value - mean) / std ORDER BY feature, mean, std, weight) AS contribution
    FROM input_values JOIN model_terms USING (feature)
    GROUP BY ALL
) USING (model_id, market_hash_name, paint_index, id)
