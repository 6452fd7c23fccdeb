-- The feature table.
-- uses: usable_sales
SELECT market_hash_name, paint_index, id, float_value, float_position_in_bucket, n_stickers, total_sticker_value,
    max_sticker_value, sticker_to_base_ratio, fade_pct, fade_rank, fade_type, blue_gem_playside, keychain_ref_price,
    def_index, paint_seed, rarity, wear_name, is_stattrak, is_souvenir, target_b, target_c, sold_at
FROM usable_sales
