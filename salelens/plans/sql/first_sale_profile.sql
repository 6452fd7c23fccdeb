-- Each response's first record, if it is valid.
-- uses: typed_records
SELECT response_id, sold_at, price / 100 AS price_usd, float_value, paint_seed, len(stickers)::INT AS n_stickers,
    n_keychains, fade_pct, blue_gem IS NOT NULL AS has_blue_gem, ref_base_price / 100 AS base_usd,
    ref_predicted_price / 100 AS predicted_usd, ref_keychain_price / 100 AS keychain_usd,
    ref_float_factor AS float_factor, price / nullif(ref_predicted_price, 0) AS sold_to_predicted
FROM typed_records
WHERE pos = 0
