-- The base-price champion's fair price for each listing with a reference price.
-- uses: champion_models
WITH attached AS (
    SELECT *, [
            [
                IF(json_type(element, '$.reference.price') LIKE '%INT',
                    coalesce(try_cast(element ->> '$.reference.price' AS INT), 0), 0)
                FOR element IN coalesce(try_cast(text AS JSON) -> '$[*]', [])
            ]
            FOR text IN [stickers, keychains]
        ] AS prices
    FROM listing_snapshots
    WHERE scm_price > 0
), inputs AS (
    SELECT *, 'target_b' AS target, len(prices[1])::INT AS n_stickers,
        coalesce(list_sum(prices[1]), 0)::BIGINT AS total_sticker_value,
        coalesce(prices[2][1], 0) AS keychain_ref_price,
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
            'n_stickers': n_stickers, 'total_sticker_value': total_sticker_value,
            'sticker_to_base_ratio': total_sticker_value / scm_price, 'fade_pct': 0, 'fade_rank': 0,
            'blue_gem_playside': 0, 'keychain_ref_price': keychain_ref_price,
            'is_stattrak': is_stattrak::INT, 'is_souvenir': is_souvenir::INT
        } AS input
    FROM attached
)
SELECT listing_id, _snapshot_date, _ingested_at, market_hash_name, price, scm_price, n_stickers, total_sticker_value,
    keychain_ref_price,
    intercept + coalesce(list_sum([t.weight * (input[t.feature] - t.mean) / nullif(t.std, 0) FOR t IN terms]), 0)
        AS prediction,
    scm_price * exp(prediction) AS fair_price
FROM inputs JOIN champion_models USING (target)
