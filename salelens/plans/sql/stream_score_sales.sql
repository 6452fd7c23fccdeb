-- The appraisal champion's fair price for every usable landed sale.
-- uses: flat_sales, champion_models
WITH inputs AS (
    SELECT *, 'target_c' AS target, coalesce(list_sum([s.ref_price FOR s IN stickers]), 0) AS sticker_value,
        blue_gem ->> '$.playside_blue' AS playside,
        MAP {
            'float_value': float_value::DOUBLE,
            'float_position_in_bucket': CASE wear_name
                WHEN 'Factory New' THEN float_value::DOUBLE / 0.07
                WHEN 'Minimal Wear' THEN (float_value::DOUBLE - 0.07) / 0.08
                WHEN 'Field-Tested' THEN (float_value::DOUBLE - 0.15) / 0.23
                WHEN 'Well-Worn' THEN (float_value::DOUBLE - 0.38) / 0.07
                WHEN 'Battle-Scarred' THEN (float_value::DOUBLE - 0.45) / 0.55
                ELSE 0
            END,
            'n_stickers': len(stickers), 'total_sticker_value': sticker_value,
            'sticker_to_base_ratio': sticker_value / ref_base_price, 'fade_pct': coalesce(fade_pct, 0),
            'fade_rank': coalesce(fade_rank, 0),
            'blue_gem_playside': CASE
                WHEN json_type(blue_gem, '$.playside_blue') = 'BOOLEAN' THEN (playside = 'true')::DOUBLE
                WHEN isfinite(try_cast(playside AS DOUBLE)) THEN try_cast(playside AS DOUBLE)
                ELSE 0
            END,
            'keychain_ref_price': coalesce(keychain_ref_price, 0),
            'is_stattrak': is_stattrak::INT, 'is_souvenir': is_souvenir::INT
        } AS input
    FROM flat_sales
    WHERE least(price, ref_base_price, ref_predicted_price) > 0
        AND price / ref_base_price <= 10 AND price / ref_predicted_price <= 10
)
SELECT response_id, pos, market_hash_name, paint_index, id, price, model_id,
    exp(intercept + coalesce(list_sum([t.weight * (input[t.feature] - t.mean) / nullif(t.std, 0) FOR t IN terms]), 0))
        AS multiplier,
    multiplier * ref_predicted_price AS fair_price
FROM inputs JOIN champion_models USING (target)
