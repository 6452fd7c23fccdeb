-- The numeric model inputs as doubles.
-- uses: usable_sales
SELECT market_hash_name, paint_index, id, COLUMNS(* EXCLUDE (market_hash_name, paint_index, id))::DOUBLE
FROM (
    SELECT market_hash_name, paint_index, id, float_value, float_position_in_bucket, n_stickers, total_sticker_value,
        sticker_to_base_ratio, fade_pct, fade_rank, blue_gem_playside, keychain_ref_price, is_stattrak, is_souvenir
    FROM usable_sales
)
