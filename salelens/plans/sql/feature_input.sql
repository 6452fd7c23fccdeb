-- The columns that the features are built from.
-- uses: sales_latest
SELECT price, ref_base_price, ref_predicted_price, market_hash_name, paint_index, float_value, wear_name,
    stickers, fade_pct, fade_rank, fade_type, blue_gem, keychain_ref_price, def_index, paint_seed, rarity,
    is_stattrak, is_souvenir, sold_at
FROM sales_latest
