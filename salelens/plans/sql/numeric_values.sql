-- Every numeric feature, ratio and target of every usable sale, one value per row.
-- uses: usable_sales
SELECT *, name NOT IN ('ratio_b', 'ratio_c', 'target_b', 'target_c') AS is_feature
FROM (
    UNPIVOT (
        SELECT market_hash_name, paint_index, id, COLUMNS([
            'float_value', 'float_position_in_bucket', 'n_stickers', 'total_sticker_value', 'max_sticker_value',
            'sticker_to_base_ratio', 'fade_pct', 'fade_rank', 'blue_gem_playside', 'keychain_ref_price',
            'ratio_b', 'ratio_c', 'target_b', 'target_c'
        ])::DOUBLE
        FROM usable_sales
    ) ON COLUMNS(* EXCLUDE (market_hash_name, paint_index, id)) INTO NAME name VALUE value
)
